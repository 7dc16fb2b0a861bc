"""Queries that run the LLM operators over the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lower,
    lpad,
    sha1,
    sha2,
)

from floortally.llm import (
    bpe,
    embedding_dedup,
    neighbours,
    quality,
    simhash,
    token_records,
    toxicity,
    warc_files,
)
from floortally.llm.corpus import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT_ID,
    Corpus,
    plan_standard_mix,
    load_word_codec,
)
from floortally.llm.tokenizer_files import read_tokenizer
from floortally.llm.training import is_held_out
from floortally.llm.warc_captures import assemble_captures, resolve_revisits
from floortally.workspace import new_run_folder

QUERY_ID_STEP = 100


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on positive and unlabelled examples."""
    corpus = Corpus(spark, corpus_dir)
    return _predict(
        corpus, corpus.toxicity_model().score(), toxicity.TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix so that every source meets its target."""
    plan = plan_standard_mix(Corpus(spark, corpus_dir).table("documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_record_export(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write each document's token ids as a binary record, then read back its offset, token count and checksum."""
    output_dir = new_run_folder(spark, "token_records")
    documents = Corpus(spark, corpus_dir).table("documents")
    token_records.write_records(
        documents, read_tokenizer(BYTE_TOKENIZER), output_dir, END_OF_DOCUMENT_ID
    )
    records = token_records.read_records(
        token_records.read_index(spark, output_dir), output_dir, packed=True
    )
    return records.select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings (cosine similarity >= 0.95) and identify the one to keep per cluster."""
    return embedding_dedup.near_duplicates(
        Corpus(spark, corpus_dir).table("embeddings")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with the quality classifier."""
    corpus = Corpus(spark, corpus_dir)
    return _predict(corpus, corpus.quality_model().score(), quality.QUALITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    round_tripped = bpe.encode_and_decode(
        Corpus(spark, corpus_dir).table("documents"), load_word_codec(), packed=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return round_tripped.select("doc_id", _n_tokens(), *digests)


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linked by Hamming distance <= 4."""
    clusters = simhash.near_duplicates(Corpus(spark, corpus_dir).table("documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = Corpus(spark, corpus_dir).table("embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0),
    )


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each page's capture metadata."""
    output_dir = new_run_folder(spark, "warc")
    records = warc_files.read_records(
        warc_files.write_archives(Corpus(spark, corpus_dir).table("pages"), output_dir),
        output_dir,
    )
    record_summaries = records.select(
        *("record_id", "record_type", "concurrent_to", "refers_to"),
        col("fields")[warc_files.PAGE_ID_FIELD].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    payload_record = coalesce("original.record", "record")
    return resolve_revisits(assemble_captures(record_summaries)).select(
        get("metadata", 0)["page_id"].alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "record.record_type",
        get("original.metadata", 0)["page_id"].alias("refers_to"),
    )


def _predict(corpus: Corpus, score: Column, threshold: float) -> DataFrame:
    scored = corpus.table("documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _n_tokens() -> Column:
    return expr("length(ids) div 4 AS n_tokens")

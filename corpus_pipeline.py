"""Convert raw documents to token ids: quality and toxicity filters, near-deduplication, source mixing, tokenization.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, whose
labelled documents are used to train the classifiers. All stages but the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from floortally.llm import bpe, mixing, quality, simhash, toxicity
from floortally.llm.corpus import Corpus, plan_standard_mix, load_word_codec
from floortally.workspace import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Rows are scored independently."""
    return quality.filter_by_quality(docs, Corpus(spark, sf_dir).quality_model())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the toxicity classifier rejects, keeping null and blank texts. Rows are scored independently."""
    return toxicity.filter_toxic_documents(docs, Corpus(spark, sf_dir).toxicity_model())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Duplicate rows form a cluster, as do texts without words."""
    return simhash.remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row zero to three times, keeping its id, so that every source (including null) meets its target."""
    return mixing.apply_mix(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and decoded-text hash. Null or empty texts have no tokens."""
    return bpe.encode_and_decode(docs, load_word_codec()).select(
        *("doc_id", "source", "ids"),
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs

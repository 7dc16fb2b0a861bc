"""Access to corpus tables, plus the models and settings used to preprocess their documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floortally.llm import bpe, mixing, quality, toxicity
from floortally.llm.tokenizer_files import read_tokenizer
from floortally.llm.training import is_held_out

SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


@dataclass(frozen=True)
class Corpus:
    """Reads documents, labels, embeddings, pages and conversations from ``{folder}/{name}.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def quality_model(self) -> quality.QualityModel:
        """Train the quality model, excluding the 20% holdout set."""
        return quality.train(*self._training_tables())

    def toxicity_model(self) -> toxicity.ToxicityClassifier:
        """Train the toxicity classifier, excluding the 20% holdout set."""
        return toxicity.train(*self._training_tables())

    def _training_tables(self) -> list[DataFrame]:
        return [
            self.table(name).filter(~is_held_out()) for name in ("documents", "labels")
        ]


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix with the corpus word count as its budget and source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def load_word_codec(tokenizer_folder: str | None = None) -> bpe.Codec:
    """Load and compile the lowercasing BPE tokenizer that uses an end-of-word suffix."""
    return bpe.Codec.compile(read_tokenizer(WORD_TOKENIZER, tokenizer_folder))

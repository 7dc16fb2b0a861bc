"""Synthetic texts and DataFrames for testing the corpus operators."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases: blank text, unusual whitespace, special tokens, accents, non-Latin scripts, very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's  THEY'RE we'LL , don't\n\n\nstop!!! 12345 ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "é é ́ İstanbul ΟΔΟΣ ǅ ß ẞ ſ Å",
    "no\xa0 break  em　  wide\x85 next  ᠎   end\x1c \x00 \x7f",
    "漢字かな 한국어 😀👩‍👩‍👧 \U0010ffff",
    "a" * 3001 + " " + "ab" * 1500,
    "word " * 60_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "size",
        "count",
        "score",
        "ids",
        "decoded",
        "shard",
        "block",
        "lot",
        "copies",
        "weight",
        "label",
    ),
    *(
        "fingerprint",
        "component",
        "node",
        "vector",
        "digest",
        "payload",
        "path",
        "place",
        "part",
        "total",
        "a.b",
    ),
)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        spark_schema,
    )
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional source."""
    return table(spark, "doc_id long, text string, source string", list(rows))


def random_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "sto",
        "vé",
        "ul",
        "dra",
        "en",
        "the",
        "or",
        "ßa",
    )
    text = " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice(("",) * 8 + (",", "."))
        for _ in range(n_words)
    )
    return re.sub(r"(?:^|\. )\w", lambda match: match[0].upper(), text)


def random_edge_case_texts(seed: int, count: int) -> list[str]:
    """Generate texts by randomly concatenating fragments of the edge-case texts."""
    rng = Random(seed)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[2:9]),
        *"      .,;:?",
        "<|endoftext|>",
        "the",
        "ing",
        "'s",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def reference_components(ids: Sequence[int], adjacency) -> list[int]:
    """Return the minimum ID in each node's connected component, using depth-first search on the adjacency matrix."""
    component_ids: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[start]
                stack += [
                    neighbour
                    for neighbour in adjacency[node].nonzero()[0].tolist()
                    if neighbour not in component_ids
                ]
    return [component_ids[node] for node in range(len(ids))]

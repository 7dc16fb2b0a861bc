"""Helpers for building archives, running queries and comparing rows."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from floortally.catalog import discover_queries
from floortally.definitions import build_sql_definition
from floortally.sources.schemas import SCHEMAS

QUERIES = discover_queries()
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_folder(name: str = "sf0.001") -> str:
    """Return the path to a sample archive, or skip the calling test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample archives.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named archive table's schema. Missing values are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named archive table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive as Parquet files and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_sorted_tuples(
    rows: DataFrame | pa.Table | Iterable, *columns: str
) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting columns from a DataFrame or Arrow table."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = (rows.select(columns) if columns else rows).to_pylist()
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(
        tuples, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _are_exactly_equal(actual, expected)
    ):
        return
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)


def grouped(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values when given multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def evaluate_expression(
    spark: SparkSession,
    expr_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Evaluate a column expression on each text and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [value for (value,) in df.select(expr_fn(df["text"])).collect()]


class Results:
    """Cache of query results for one archive. Each query runs once, and queries may run concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._pool = ThreadPoolExecutor(6)
        self._running: dict[str, Future] = {}
        self._database = duckdb.connect()
        for table_name in SCHEMAS:
            self._database.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )

    def __enter__(self) -> "Results":
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)
        self._database.close()

    def start(self, *query_names: str) -> None:
        """Submit queries for background execution, skipping any already submitted."""
        for query_name in query_names:
            if query_name not in self._running:
                self._running[query_name] = self._pool.submit(self._run, query_name)

    def of(self, query_name: str) -> pa.Table:
        """Return the query result as an Arrow table, blocking until it is ready."""
        self.start(query_name)
        return self._running[query_name].result()

    def rows(self, query_name: str) -> list[dict]:
        """Return the query result as a list of dictionaries."""
        return self.of(query_name).to_pylist()

    def defined(self, query_name: str) -> pa.Table:
        """Run the query's SQL definition in DuckDB and return the result."""
        return self._database.sql(build_sql_definition(query_name)).to_arrow_table()

    def input(self, table_name: str) -> list[dict]:
        """Read an input table from the archive as a list of dictionaries."""
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def _run(self, query_name: str) -> pa.Table:
        return QUERIES[query_name](self.spark, self.folder).toArrow()


def _are_exactly_equal(left: pa.Table, right: pa.Table) -> bool:
    with duckdb.connect() as connection:
        connection.register("one", left)
        connection.register("other", right)
        return (
            left.shape == right.shape
            and not connection.sql("FROM one EXCEPT ALL FROM other").fetchall()
        )


def _sort_key(value):
    if isinstance(value, dict):
        return repr(value)
    return round(value, 7) if isinstance(value, float) else value

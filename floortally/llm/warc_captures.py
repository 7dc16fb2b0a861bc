"""Group WARC records into captures: a response or revisit with its concurrent request and metadata records.

A capture's records may span several archives, and crawlers differ in which record carries the
WARC-Concurrent-To reference. Records are therefore joined on their ids in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    first,
    md5,
    struct,
    unhex,
    when,
)

from floortally.workspace import staged

_MAIN_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with its main ``record`` and arrays of its ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All input columns are nested in the
    output, so drop or hash the payload first unless it is needed. Metadata may also be linked through the request.

    Records are deduplicated by id. A main record with no related records gets empty arrays.
    Records with a null id, and requests or metadata not linked to a main record, are dropped.
    """
    records = staged(records.dropna(subset="record_id").dropDuplicates(["record_id"]))
    record_type = col("record_type")
    record_key = _join_key("record_id")
    record_struct = struct("*").alias("record")

    references = records.select(
        record_key.alias("a"), explode("concurrent_to").alias("b")
    ).withColumn("b", _join_key("b"))
    edges = references.union(references.select("b", "a"))
    main_records = records.filter(record_type.isin(*_MAIN_TYPES))
    direct_links = staged(
        edges.toDF("capture", "member").join(
            main_records.select(record_key.alias("capture")), "capture", "left_semi"
        )
    )
    request_metadata = (
        records.filter(record_type == "metadata")
        .select(record_key.alias("note"), explode("concurrent_to").alias("member"))
        .withColumn("member", _join_key("member"))
        .join(
            records.filter(record_type == "request").select(record_key.alias("member")),
            "member",
            "left_semi",
        )
    )
    capture_members = direct_links.union(
        direct_links.join(staged(request_metadata), "member").select("capture", "note")
    ).distinct()

    def collect_by_type(target_type: str) -> Column:
        matches = collect_list(
            when(col("record.record_type") == target_type, col("record"))
        )
        return array_sort(
            matches,
            lambda left, right: when(left.record_id < right.record_id, -1).otherwise(1),
        )

    related_records = records.filter(record_type.isin("request", "metadata")).select(
        record_key.alias("member"), record_struct
    )
    return (
        main_records.select(record_key.alias("capture"), record_struct)
        .unionByName(related_records.join(capture_members, "member").drop("member"))
        .groupBy("capture")
        .agg(
            first(
                when(col("record.record_type").isin(*_MAIN_TYPES), col("record")), True
            ).alias("record"),
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
        .drop("capture")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the ``original`` capture that each revisit record ``refers_to``, or null if there is no match."""
    # Materialize the captures so Spark can split a skewed join when many revisits refer to one response.
    captures = staged(captures)
    is_revisit = col("record.record_type") == "revisit"
    originals = captures.filter(~is_revisit).select(struct("*").alias("original"))
    join_condition = col("record.refers_to") == col("original.record.record_id")
    revisits = captures.filter(is_revisit).join(originals, join_condition, "left")
    return revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def _join_key(id_col: str) -> Column:
    """Hash a record id into a 16-byte join key."""
    return unhex(md5(id_col))

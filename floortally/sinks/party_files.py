"""Render Senate summary files with one column for each party counted in the roll call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    collect_list,
    concat_ws,
    create_map,
    flatten,
    format_string,
    lit,
    map_keys,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from floortally.functions import csv_text
from floortally.functions.members import PARTY_NAMES
from floortally.sinks.files import whole_files


def render_party_files(summary_df: DataFrame) -> DataFrame:
    """Return the ``format`` and ``content`` of each roll call's files, given summary rows with a ``by_party`` map.

    Party columns are sorted by party code. Parties with no known name are labeled with their code.
    """

    def party_name(party: Column) -> Column:
        return coalesce(
            *(when(party == code, name) for code, name in PARTY_NAMES.items()), party
        )

    def format_json_field(key: Column, value: Column) -> Column:
        return regexp_replace(to_json(create_map(key, value)), r"\A\{|\}\z", "")

    def format_record(row: Column) -> Column:
        counts = transform(
            "parties", lambda party: coalesce(row["by_party"][party], lit(0))
        )
        fields = zip_with(transform("parties", party_name), counts, format_json_field)
        return struct(
            concat_ws(
                ",",
                csv_text.format_csv_record(row["vote"]),
                counts.cast("array<string>"),
            ).alias("csv"),
            format_string(
                "{%s}",
                concat_ws(",", format_json_field(lit("vote"), row["vote"]), fields),
            ).alias("json"),
        )

    summary_rows = collect_list(struct("sort_pos", "vote", "by_party"))
    header = concat_ws(
        ",",
        lit("vote"),
        transform(
            "parties", lambda party: csv_text.format_csv_record(party_name(party))
        ),
    )
    return (
        summary_df.groupBy("roll_call_id")
        .agg(
            array_sort(
                summary_rows, lambda left, right: left["sort_pos"] - right["sort_pos"]
            ).alias("lines"),
            sort_array(
                array_distinct(flatten(collect_list(map_keys("by_party"))))
            ).alias("parties"),
        )
        .withColumn("records", transform("lines", format_record))
        .select("roll_call_id", whole_files(header))
    )

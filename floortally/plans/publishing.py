"""Publish both chambers' files to the requested buckets and list the published objects."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    from_json,
    get,
    json_array_length,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    when,
)

from floortally.functions import csv_text
from floortally.functions.arrays import drop_header
from floortally.operators.screening import with_columns_evaluated_once
from floortally.plans.buckets import BucketConfig
from floortally.plans.chamber_jobs import HouseJob, SenateJob
from floortally.sinks.files import with_content, write_files
from floortally.sources.archive import Archive
from floortally.workspace import run_concurrently, staged

_OBJECT_COLUMNS = ("bucket_name", "object_key", "roll_call_id")


def publish(archive: Archive, buckets: BucketConfig) -> DataFrame:
    """Publish each roll call's detail and summary as CSV and JSON, and count the ``records`` read back from each.

    A failed write fails the job. Republishing overwrites the same objects and leaves all others unchanged.
    """
    requests = archive.table("vote_requests").filter(col("bucket_name") != "")
    archive = archive.with_tables(vote_requests=requests)
    house_job = HouseJob(archive)
    senate_job = SenateJob(archive)
    run_concurrently(archive.spark, house_job.load, senate_job.load)
    objects = buckets.objects(
        staged(house_job.files().union(senate_job.files())), requests
    )
    write_files(objects, buckets.base)
    return _read_written_files(objects, buckets.base).select(
        *_OBJECT_COLUMNS, "output_kind", "records"
    )


def write_and_publish(
    archive: Archive, output: str, buckets: BucketConfig
) -> DataFrame:
    """Run both chambers' jobs and publish their files, parsing each page once; read back and list files and objects.

    A file in ``output`` has an empty ``bucket_name``. Senate summaries have a column for each party on their
    roll call; the column names and sums are returned as ``party_columns`` and ``party_sums``.
    """
    jobs = HouseJob(archive), SenateJob(archive, all_parties=True)
    house_files, senate_files = run_concurrently(
        archive.spark, *(partial(job.write, output, buckets) for job in jobs)
    )
    files = house_files.union(senate_files)
    written = files.withColumns({"bucket_name": lit(""), "object_key": col("path")})
    published = buckets.objects(files, archive.table("vote_requests"))
    listing = _read_written_files(written, output).unionByName(
        _read_written_files(published, buckets.base)
    )

    is_senate_summary = (col("output_kind") == "summary") & col(
        "roll_call_id"
    ).startswith("senate")
    parties = coalesce(drop_header(get("grid", 0)), array())

    def sum_column(_: Column, index: Column) -> Column:
        counts = transform(
            drop_header("grid"), lambda record: record[index + 1].cast("bigint")
        )
        return aggregate(
            counts, lit(0).cast("bigint"), lambda total, count: total + count
        )

    return with_columns_evaluated_once(
        listing, grid=when(is_senate_summary, _parse_file_rows())
    ).select(
        *_OBJECT_COLUMNS,
        "records",
        parties.alias("party_columns"),
        transform(parties, sum_column).alias("party_sums")
    )


def _read_written_files(files: DataFrame, base_path: str) -> DataFrame:
    csv_record_count = size(csv_text.records("content")) - 1
    record_count = when(col("format") == "csv", csv_record_count).otherwise(
        json_array_length("content")
    )
    loaded_files = with_content(files.filter("has_records").drop("content"), base_path)
    return loaded_files.withColumn("records", record_count.cast("bigint"))


def _parse_file_rows() -> Column:
    """Parse CSV or JSON content into a header row followed by data rows, each an array of strings."""
    csv_rows = transform(
        csv_text.records("content"),
        lambda line: transform(csv_text.fields(line), csv_text.unquote),
    )
    objects = from_json("content", "array<map<string,string>>")
    json_rows = array_prepend(
        transform(objects, lambda obj: map_values(obj)), map_keys(get(objects, 0))
    )
    return when(col("format") == "csv", csv_rows).otherwise(json_rows)

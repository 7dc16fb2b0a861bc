"""Destination bucket configuration for published roll call files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, regexp_replace, url_encode

from floortally.extract import manifest


@dataclass(frozen=True)
class BucketConfig:
    """``base`` is the buckets' parent folder or a bare scheme such as ``s3://``. ``prefix`` is the object key prefix."""

    base: str
    prefix: str = ""

    def objects(self, files: DataFrame, requests: DataFrame) -> DataFrame:
        """Return a row per file and requested ``bucket_name``, with ``object_key`` and ``path`` relative to ``base``."""
        # Bucket names come from requests. Escape each to a single path segment to prevent path traversal.
        escaped_bucket = regexp_replace(url_encode("bucket_name"), r"\A\.", "%2E")
        return (
            files.join(manifest.get_requested_buckets(requests), "roll_call_id")
            .withColumn("object_key", concat(lit(self.prefix), "path"))
            .withColumn("path", concat_ws("/", escaped_bucket, "object_key"))
        )

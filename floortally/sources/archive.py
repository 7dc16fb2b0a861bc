"""Read an archive: a directory with one Parquet table for each entry in ``SCHEMAS``."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floortally.sources.schemas import SCHEMAS
from floortally.sources.sites import DEFAULT_SITES, SiteConfig


@dataclass(frozen=True)
class Archive:
    """Reads ``{folder}/{table}.parquet`` unless overridden in ``given``. Only the tables a job reads need to exist."""

    spark: SparkSession
    folder: str
    sites: SiteConfig = DEFAULT_SITES
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_tables(self, **overrides: DataFrame) -> "Archive":
        """Return a copy of the archive with the named tables overridden by these DataFrames."""
        return replace(self, given={**self.given, **overrides})

    def location(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name in self.given:
            return self.given[name].to(StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def house_pages(self) -> DataFrame:
        """Return all successful fetches of House roll call pages."""
        return self.table("vote_pages").filter(self.sites.is_house_page())

    def senate_pages(self) -> DataFrame:
        """Return all successful fetches of Senate roll call pages."""
        return self.table("vote_pages").filter(self.sites.is_senate_page())

    def house_member_lists(self) -> DataFrame:
        """Return all successful fetches of the House member list."""
        return self.table("roster_pages").filter(self.sites.is_house_member_list())

    def senate_member_lists(self) -> DataFrame:
        """Return all successful fetches of the Senate member list."""
        return self.table("roster_pages").filter(self.sites.is_senate_member_list())

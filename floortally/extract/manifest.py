"""Build the roll call manifest from requests, with each roll call's page URL and filename stems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    format_string,
    lit,
    when,
)

from floortally.operators.screening import accepted, filter_rejected
from floortally.sources.sites import DEFAULT_SITES, SiteConfig

# Minimum width of a zero-padded vote number.
HOUSE_DIGITS, SENATE_DIGITS = 3, 5

# Formats for a roll call's ID and filename stems, from year and number (House) or congress, session and number (Senate).
HOUSE_NAME_FORMATS = {
    "roll_call_id": "house-%d-%s",
    "detail_stem": "house_vote_%d_vote_%s",
    "summary_stem": "house_partisan_summary_%d_vote_%s",
    "short_stem": "house_%d_%s",
}
SENATE_NAME_FORMATS = {
    "roll_call_id": "senate-%d-%d-%s",
    "detail_stem": "senate_vote_%d_%d_vote_%s",
    "summary_stem": "senate_partisan_summary_%d_%d_vote_%s",
    "short_stem": "senate_%d_%d_vote_%s",
}


def pad_vote_number(digits: int) -> Column:
    """Zero-pad ``vote_number`` to ``digits`` digits. Longer numbers are never truncated."""
    return format_string(f"%0{digits}d", "vote_number")


def format_house_name(name: str) -> Column:
    """Apply one of :data:`HOUSE_NAME_FORMATS` to ``vote_year`` and ``vote_number``."""
    return format_string(
        HOUSE_NAME_FORMATS[name], "vote_year", pad_vote_number(HOUSE_DIGITS)
    )


def format_senate_name(name: str) -> Column:
    """Apply one of :data:`SENATE_NAME_FORMATS` to ``congress``, ``session_no`` and ``vote_number``."""
    return format_string(
        SENATE_NAME_FORMATS[name],
        "congress",
        "session_no",
        pad_vote_number(SENATE_DIGITS),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to requests that identify no roll call. The other chamber's fields are ignored."""

    def is_null_or_nonpositive(column: str) -> Column:
        return coalesce(column, lit(0)) <= 0

    is_house = col("chamber").eqNullSafe("house")
    is_senate = col("chamber").eqNullSafe("senate")
    return requests.withColumn(
        "reason",
        when(~is_house & ~is_senate, "unknown_chamber")
        .when(is_null_or_nonpositive("vote_number"), "bad_vote_number")
        .when(is_house & is_null_or_nonpositive("vote_year"), "bad_vote_year")
        .when(is_senate & is_null_or_nonpositive("congress"), "bad_congress")
        .when(is_senate & is_null_or_nonpositive("session_no"), "bad_session_no"),
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated invalid requests with their rejection ``reason``."""
    return filter_rejected(validate_requests(requests)).distinct()


def get_valid_requests(
    requests: DataFrame, sites: SiteConfig = DEFAULT_SITES
) -> DataFrame:
    """Return valid requests with their roll call ID, filename stems and ``url``. Keeps duplicates; supports streaming."""
    is_house = col("chamber") == "house"
    columns = {
        name: when(is_house, format_house_name(name)).otherwise(
            format_senate_name(name)
        )
        for name in HOUSE_NAME_FORMATS
    }
    columns["url"] = when(
        is_house, sites.house_vote_url(col("vote_year"), pad_vote_number(HOUSE_DIGITS))
    ).otherwise(
        sites.senate_vote_url(
            col("congress"), col("session_no"), pad_vote_number(SENATE_DIGITS)
        )
    )
    return accepted(validate_requests(requests)).withColumns(columns)


def build_manifest(requests: DataFrame, sites: SiteConfig = DEFAULT_SITES) -> DataFrame:
    """Return one row per roll call with a valid request, with its count of distinct ``requests``."""
    return (
        get_valid_requests(requests, sites)
        .groupBy(
            "roll_call_id",
            "chamber",
            "url",
            "detail_stem",
            "summary_stem",
            "short_stem",
        )
        .agg(count_distinct("request_id").alias("requests"))
    )


def get_requested_buckets(requests: DataFrame) -> DataFrame:
    """Return each distinct destination ``bucket_name`` per roll call."""
    return (
        get_valid_requests(requests)
        .filter(col("bucket_name") != "")
        .select("roll_call_id", "bucket_name")
        .distinct()
    )

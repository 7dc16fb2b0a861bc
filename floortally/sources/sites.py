"""URL configuration for the House and Senate websites."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_string, lit, regexp_replace, when


@dataclass(frozen=True)
class SiteConfig:
    """Source URLs of an archive's pages. Paths are relative to each chamber's base URL."""

    house: str = "https://house.example/"
    house_votes: str = "Votes/"
    house_ballot_view: str = "?Page=2"
    house_members: str = "members"
    senate: str = "https://senate.example/"
    senate_votes: str = ""
    senate_members: str = "members.xml"

    def chamber(self, url: Column) -> Column:
        """Classify a URL as ``house``, ``senate`` or ``other``."""
        return (
            when(url.startswith(self.house), "house")
            .when(url.startswith(self.senate), "senate")
            .otherwise("other")
        )

    def house_vote_url(self, year: Column, padded_number: Column) -> Column:
        """Build the URL of the page listing a House roll call's totals and ballots."""
        return concat(
            lit(self.house + self.house_votes),
            year.cast("string"),
            padded_number,
            lit(self.house_ballot_view),
        )

    def senate_vote_url(
        self, congress: Column, session: Column, padded_number: Column
    ) -> Column:
        """Build the URL of the page listing a Senate roll call's ballots."""
        path = format_string(
            "vote%1$d%2$d/vote_%1$d_%2$d_%3$s.htm", congress, session, padded_number
        )
        return concat(lit(self.senate + self.senate_votes), path)

    def without_view(self, url: Column) -> Column:
        """Strip the ballot view suffix so that both views of a page have the same canonical URL."""
        return regexp_replace(url, rf"\Q{self.house_ballot_view}\E\z", "")

    def house_roll_call_id(self, url: Column) -> Column:
        """Extract the roll call ID from a House URL for either view, or return null if it doesn't match."""
        pattern = rf"\A\Q{self.house}{self.house_votes}\E([0-9]{{4}})([0-9]{{3,}})\z"
        canonical_url = self.without_view(url)
        return when(
            canonical_url.rlike(pattern),
            regexp_replace(canonical_url, pattern, "house-$1-$2"),
        )

    def senate_roll_call_id(self, url: Column) -> Column:
        """Extract the roll call ID from a Senate URL, or return null if it doesn't match."""
        pattern = rf"\A\Q{self.senate}{self.senate_votes}\Evote[0-9]+/vote_([0-9]+)_([0-9]+)_([0-9]{{5,}})\.htm\z"
        return when(url.rlike(pattern), regexp_replace(url, pattern, "senate-$1-$2-$3"))

    def is_house_page(self) -> Column:
        """Return a predicate for successful fetches from the House website."""
        return is_http_ok() & col("url").startswith(self.house)

    def is_senate_page(self) -> Column:
        """Return a predicate for successful fetches from the Senate website."""
        return is_http_ok() & col("url").startswith(self.senate)

    def is_house_member_list(self) -> Column:
        """Return a predicate for successful fetches of the House member list."""
        return is_http_ok() & (col("url") == self.house + self.house_members)

    def is_senate_member_list(self) -> Column:
        """Return a predicate for successful fetches of the Senate member list."""
        return is_http_ok() & (col("url") == self.senate + self.senate_members)


DEFAULT_SITES = SiteConfig()


def is_http_ok() -> Column:
    """Return a predicate for fetches with HTTP status 200."""
    return col("http_status").eqNullSafe(200)


def has_page() -> Column:
    """Return a predicate for successful fetches with a non-null (possibly empty) body."""
    return is_http_ok() & col("body").isNotNull()

"""Resumable backfill that extracts the ballots of all requested roll calls in batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    when,
)

from floortally.extract import lookup, manifest
from floortally.operators.screening import accepted
from floortally.plans.both_chambers import load_selected_ballots
from floortally.sinks.blocks import roll_call_block
from floortally.sinks.tables import Table
from floortally.sources.archive import Archive
from floortally.workspace import staged

LEDGER_SCHEMA = (
    "roll_call_id string, fetch_id bigint, outcome string, ballots bigint, attempt int"
)


class Backfill:
    """Maintains a ballot ``store`` and a ``ledger`` of processed roll calls, both in ``folder``.

    Each batch writes its ballots before updating the ledger. If a run stops in between, the
    next run reprocesses those roll calls and overwrites their ballots.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Table(
            spark, f"{folder}/ballots", ["roll_call_id"], block=roll_call_block()
        )
        self.ledger = Table(
            spark, f"{folder}/ledger", ["roll_call_id"], schema=LEDGER_SCHEMA
        )

    def run(
        self, archive: Archive, batches: int = 10, stop_after: int | None = None
    ) -> DataFrame:
        """Process the pending roll calls in ``batches`` of roughly equal size, and return the ledger.

        The ledger's ``outcome`` is ``done``, ``empty`` (a page without ballots), ``missing``,
        ``failed`` or ``unavailable``; ``attempt`` is the number of the run that processed the roll call.
        """
        ledger = self.ledger.read()
        attempt = (ledger.agg(F.max("attempt")).first()[0] or 0) + 1
        pending = staged(self._pending(archive, ledger))
        # Batch by fetch id range so each batch scans only its own pages. Roll calls without a page are assigned by hash.
        batch_key = coalesce("fetch_id", F.hash("roll_call_id"))
        for low, high in _compute_balanced_ranges(pending, batch_key, batches)[
            :stop_after
        ]:
            pages = archive.table("vote_pages").filter(
                col("fetch_id").between(low, high)
            )
            self._settle(
                archive.with_tables(vote_pages=pages),
                pending.filter(batch_key.between(low, high)),
                attempt,
            )
        return self.ledger.read()

    @staticmethod
    def _pending(archive: Archive, ledger: DataFrame) -> DataFrame:
        """Return the roll calls that are not in the ledger, or whose fetch id or page status has since changed."""
        roll_calls = manifest.build_manifest(
            archive.table("vote_requests"), archive.sites
        )
        page_statuses = lookup.add_page_status(
            roll_calls, archive.table("vote_pages"), archive.sites
        )
        status = when(col("outcome").isin("done", "empty"), "ok").otherwise(
            col("outcome")
        )
        join_key = struct("roll_call_id", "fetch_id", "status")
        processed = ledger.withColumn("status", status).select(
            join_key.alias("settled")
        )
        return page_statuses.join(processed, join_key == col("settled"), "left_anti")

    def _settle(self, archive: Archive, batch: DataFrame, attempt: int) -> None:
        has_page = col("status") == "ok"
        stored = self.store.write(
            accepted(load_selected_ballots(archive, batch.filter(has_page))),
            clear=batch,
        )
        counts = stored.groupBy("roll_call_id").agg(count("*").alias("ballots"))
        outcome = (
            when(~has_page, col("status"))
            .when(col("ballots") > 0, "done")
            .otherwise("empty")
        )
        self.ledger.write(
            batch.join(counts, "roll_call_id", "left")
            .fillna(0, ["ballots"])
            .select(
                "roll_call_id",
                "fetch_id",
                outcome.alias("outcome"),
                "ballots",
                lit(attempt).alias("attempt"),
            )
        )


def _compute_balanced_ranges(
    df: DataFrame, column: Column, num_ranges: int
) -> list[tuple[int, int]]:
    """Split the bigint domain into up to ``num_ranges`` ranges with similar row counts; none if ``df`` is empty."""
    quantiles = df.agg(
        percentile_approx(column, [(i + 1) / num_ranges for i in range(num_ranges)])
    ).first()[0]
    if quantiles is None:
        return []
    bounds = sorted(set(quantiles))[:-1]
    return list(zip([-(2**63), *(bound + 1 for bound in bounds)], [*bounds, 2**63 - 1]))

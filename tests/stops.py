"""Fault injection helpers that crash a batch job or streaming query around its commit points."""

from dataclasses import replace
from itertools import count
from unittest.mock import patch

from floortally.folders import Folder
from floortally.streaming.feeds import StreamingTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def crash_before_commit(write_number: int):
    """Return a patch that crashes the ``write_number``-th table write after it writes files but before it commits."""
    original_create_text = Folder.create_text
    write_counter = count(1)

    def create_text_or_crash(*args):
        if next(write_counter) == write_number:
            raise SimulatedCrash
        original_create_text(*args)

    return patch.object(Folder, "create_text", create_text_or_crash)


def crash_after_update(table: StreamingTable) -> StreamingTable:
    """Return a copy of the streaming table that crashes after writing a micro-batch but before Spark checkpoints it."""

    def update_and_crash(batch_df, batch_id):
        table.update(batch_df, batch_id)
        raise SimulatedCrash

    return replace(table, update=update_and_crash)

"""Fault injection helpers for crash recovery tests."""

from unittest.mock import patch

from millgauge.sources.batch_table import BatchTable


class Outage(RuntimeError):
    """A simulated application crash."""


def crash_after_commit(table_name: str):
    """Return a context manager that raises ``Outage`` right after a commit to ``table_name``."""
    original_commit = BatchTable.commit

    def commit_and_crash(table: BatchTable, *args) -> None:
        original_commit(table, *args)
        if table.location.endswith(f"/{table_name}"):
            raise Outage(table_name)

    return patch.object(BatchTable, "commit", commit_and_crash)

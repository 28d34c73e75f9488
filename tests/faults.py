"""Fault injection that simulates a node failure at a chosen point in a job."""

from contextlib import contextmanager

import pytest

from reckonry.storage.table import Table


@contextmanager
def stopped_before_publishing(table_name: str):
    """Inject a failure between the table's file write and commit, and expect the job to raise."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped for the test")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield

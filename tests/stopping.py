"""Fault injection: fail a job after it writes a table but before it publishes it."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tutormart.storage.table import Table


@contextmanager
def stopped_before_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes of the table, fail the next, and assert that the block raises."""
    original_publish, published = Table.publish, []

    def publish_or_fail(table: Table) -> Table:
        if table.path.endswith(f"/{table_name}"):
            if len(published) == after:
                raise RuntimeError("stopped by the test")
            published.append(table)
        return original_publish(table)

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with pytest.MonkeyPatch.context() as monkeypatch, expect_failure:
        monkeypatch.setattr(Table, "publish", publish_or_fail)
        yield

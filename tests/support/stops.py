"""Fault injection that simulates a node failure just before or after a write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillcast.sources.loads import AppendTable


@contextmanager
def stopped(moment, table):
    """Inject and expect a failure "before" or "after" the first write to a path containing ``table``."""
    original_append = AppendTable.append

    def failing_append(self, load_id, rows):
        should_fail = f"/{table}/" in f"{self.path}/"
        if moment == "after" or not should_fail:
            original_append(self, load_id, rows)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(AppendTable, "append", failing_append):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

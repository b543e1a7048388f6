"""Fault injection helpers for interrupting a job partway through its writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest


@contextmanager
def stopping(owner: type, method: str, at_call: int = 1) -> Iterator[None]:
    """Inject a failure after call number ``at_call`` to ``method`` completes, and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if next(call_counter) == at_call:
            raise RuntimeError("stopped by the test")
        return result

    with patch.object(owner, method, call_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the Parquet files visible to readers of the table, as paths relative to ``table_dir``."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {path for path in files if not path.parts[0].startswith(("_", "."))}

"""Fault injection helpers that simulate a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tillbook import Warehouse
from tillbook.sources import folders


@contextmanager
def stop_before_finishing(folder: str) -> Iterator[None]:
    """Inject and expect a failure after data is written to `folder`, before its commit marker."""
    original_create_text = folders.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        if f"/{folder}/" in path:
            raise RuntimeError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stop_before_rewriting(table: str, time: int) -> Iterator[None]:
    """Inject and expect a stream failure just before rewrite number `time` (1-based) of `table`."""
    original_revise = Warehouse.revise
    call_counter = count(1)

    def revise_or_fail(warehouse: Warehouse, name: str, *args, **kwargs) -> None:
        if name == table and next(call_counter) == time:
            raise RuntimeError("stopped by the test")
        original_revise(warehouse, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "revise", revise_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

"""Fault injection for simulating a job crash at a specific write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from civiclake.sources.warehouse import Warehouse


@contextmanager
def crash(when: str, table: str) -> Iterator[None]:
    """Inject an error "before" or "after" the first write to ``table`` and assert it is raised."""
    original_write = Warehouse._write

    def write_or_crash(warehouse: Warehouse, name: str, *args: object) -> None:
        if name != table or when == "after":
            original_write(warehouse, name, *args)
        if name == table:
            raise OSError("deliberate crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="deliberate crash"
    ):
        patch.setattr(Warehouse, "_write", write_or_crash)
        yield

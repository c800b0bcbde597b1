"""Fault injection helpers that simulate a crash immediately before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from playmart.schema import Table
from playmart.warehouse import Warehouse, tables


def clear_owned_folders(warehouse: Warehouse) -> None:
    """Simulate a restart by clearing the record of warehouse folders written by this process."""
    for folder in [
        folder
        for folder in tables._OWNED_FOLDERS
        if folder.startswith(warehouse.location)
    ]:
        del tables._OWNED_FOLDERS[folder]


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_before_commit(table: Table) -> Iterator[None]:
    original_commit = Warehouse.commit

    def failing_commit(warehouse, pending):
        if pending.table.name == table.name:
            raise SimulatedCrash(table.name)
        return original_commit(warehouse, pending)

    with patch.object(Warehouse, "commit", failing_commit):
        yield


@contextmanager
def stop_after_commit(table: Table) -> Iterator[None]:
    original_commit = Warehouse.commit

    def failing_commit(warehouse, pending):
        result = original_commit(warehouse, pending)
        if pending.table.name == table.name:
            raise SimulatedCrash(table.name)
        return result

    with patch.object(Warehouse, "commit", failing_commit):
        yield

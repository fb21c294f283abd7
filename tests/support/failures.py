"""Fault injection for crashing a job at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tremorlake.storage import logs, table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Crash before the named table is written or, for a log, between its write and its commit."""
    write_version = table.write_version
    rename = logs.rename

    def write_or_crash(spark, writer, path, *args):
        if path.endswith(f"/{table_name}"):
            raise SimulatedCrash(table_name)
        return write_version(spark, writer, path, *args)

    def rename_or_crash(spark, source_path, target_path):
        if f"/{table_name}/" in target_path:
            raise SimulatedCrash(table_name)
        rename(spark, source_path, target_path)

    with (
        patch.object(table, "write_version", write_or_crash),
        patch.object(logs, "rename", rename_or_crash),
    ):
        yield

"""Test helpers for checking which of a table's data files a job rewrites or reads."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path


@contextmanager
def rewrites_only(league: str, *tables: Path):
    """Assert that the block rewrites files in each table's `league` partition and in no other."""
    files_before = [set(table.rglob("part-*")) for table in tables]
    yield
    for table_files in files_before:
        partition_files = {
            path for path in table_files if f"league={league}" in path.parts
        }
        assert table_files - partition_files and all(
            path.exists() for path in table_files - partition_files
        )
        assert not all(path.exists() for path in partition_files)


@contextmanager
def unreadable(table: Path):
    """Corrupt the table's data files for the duration of the block so that any read fails."""
    original_contents = {path: path.read_bytes() for path in table.rglob("part-*")}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)

"""Locating named tables inside a folder of Parquet tables."""

from __future__ import annotations


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``: a ``<name>.parquet`` file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_location(path: str) -> str:
    """What a file stream reads to follow the table at ``path``.

    File stream sources take a folder or a pattern. A pattern that matches only ``path`` serves a table
    stored as a single file as well as one stored as a folder, in any store that Spark can read.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"

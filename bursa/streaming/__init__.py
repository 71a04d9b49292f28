"""Structured Streaming runners and sinks: append sinks and the keyed upsert table."""

from bursa.streaming.keyed_table import KeyedTable
from bursa.streaming.runner import drain, write_append

__all__ = ["KeyedTable", "drain", "write_append"]

"""Readers for the bar collections, the topics and their raw framed values."""

from bursa.sources.collections import read_collection, read_keyed_collection, read_preview_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_company_topic, read_stock_topic, read_topic

__all__ = [
    "read_collection",
    "read_company_topic",
    "read_keyed_collection",
    "read_preview_collection",
    "read_stock_topic",
    "read_topic",
    "table_path",
]

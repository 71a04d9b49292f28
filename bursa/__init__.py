"""Spark jobs for daily stock bars: topic ingest, keyed upserts, joins and a close-price model.

Every job is a composition of DataFrame operations so that Catalyst plans it and the
same code serves batch tables and Structured Streaming sources.
"""

__all__ = ["schemas"]

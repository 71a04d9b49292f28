"""DataFrame-to-DataFrame operators. Each accepts batch and streaming DataFrames alike."""

from bursa.operators.joins import join_on_ticker, join_with_small_side
from bursa.operators.latest import latest_per_key
from bursa.operators.quality import drop_replayed_copies, split_malformed_bars
from bursa.operators.relational import (
    align_to_target,
    filter_date_equals,
    filter_date_like,
    limit_rows,
    preview_rows,
    project_columns,
    rename_to_collection,
    sql_over_view,
)

__all__ = [
    "align_to_target",
    "drop_replayed_copies",
    "filter_date_equals",
    "filter_date_like",
    "join_on_ticker",
    "join_with_small_side",
    "latest_per_key",
    "limit_rows",
    "preview_rows",
    "project_columns",
    "rename_to_collection",
    "split_malformed_bars",
    "sql_over_view",
]

"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, JVM-side)."""

from bursa.functions.columns import (
    date_contains,
    iso_day_reason,
    latest_of,
    position_order,
)

__all__ = ["date_contains", "iso_day_reason", "latest_of", "position_order"]

"""Event-time window aggregates for streams (and batches: the same code serves both).

Windows are half-open ``[start, end)`` and aligned to the epoch; with a slide, a row belongs
to every window that contains its time. Without a watermark the aggregate keeps all window
state and late rows always update their window (complete output mode); with ``watermark``
old windows are finalised and their state evicted (append or update mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_agg(df: DataFrame, ts: str, size: str, aggs: Sequence[Column], keys: Sequence[str] = (),
               slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Aggregate ``aggs`` per (window, *keys); windows flattened to window_start / window_end."""
    if watermark:
        df = df.withWatermark(ts, watermark)
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.groupBy(window.alias("window"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c not in ("window", *keys)]
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, *names
    )


def price_and_events(price: str = "unit_price") -> list[Column]:
    """Sum of non-null prices (null when all are null) and the number of rows."""
    return [F.sum(price).alias("price_sum"), F.count(F.lit(1)).alias("events")]

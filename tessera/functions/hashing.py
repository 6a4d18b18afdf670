"""Repeatable, partitioning-independent row assignment from a key hash.

``randomSplit`` depends on partition layout and row order, so a rerun on a cluster of a
different size can move rows between train and test. Hashing the key instead makes each
row's part a function of that row alone, and DuckDB or Python can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_unit(seed: int | str, *parts: str | Column) -> Column:
    """Map ``md5('<seed>:<part1>:<part2>...')`` to [0, 1) by its first 8 hex digits."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def in_training(seed: int | str, *parts: str | Column, train_fraction: float = 0.8) -> Column:
    """True for rows whose key hash falls below ``train_fraction``."""
    return key_unit(seed, *parts) < F.lit(train_fraction)


def split_label(seed: int | str, *parts: str | Column, train_fraction: float = 0.8) -> Column:
    """'train' or 'test' from the key hash."""
    return F.when(in_training(seed, *parts, train_fraction=train_fraction), "train").otherwise("test")

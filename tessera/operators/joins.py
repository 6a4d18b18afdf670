"""Join building blocks: size-checked broadcast lookups, cogroups, nested pairs, join audits.

Large fact tables meet small dimension tables through a broadcast only after a check that
reads at most ``n + 1`` rows has bounded the dimension's row count and byte size; above the
bound the join is left to a shuffle, where adaptive execution splits skewed partitions. Anything keyed by a
possibly hot key (a product on a third of all lines) is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for a side that is shipped whole to every task: at most this many rows and about
# this many bytes of row text, well under Spark's 8 GB broadcast limit and small enough to
# sit in every executor's memory beside its tasks.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose JSON text totals at most
    ``max_bytes``.

    Only the size of each row (one integer) comes back, for at most ``max_rows + 1`` rows, and
    the collect-limit path scans partitions incrementally, stopping as soon as that many rows
    are seen; a limit under an aggregate would instead start a task on every partition of a
    large input.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    sizes = df.select(size.alias("b")).limit(max_rows + 1).collect()
    return len(sizes) <= max_rows and sum(r["b"] or 0 for r in sizes) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for ``df`` when its size is proven small, else leave it to the planner
    (a shuffle join that adaptive execution may still turn into a broadcast at run time)."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[str], missing: str = "null",
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``columns`` of a unique-keyed dimension to every fact row.

    ``missing``: ``'null'`` keeps unmatched fact rows with nulls, ``'drop'`` removes them,
    ``'error'`` fails the job on the first fact key that has no dimension row (checked inside
    the join's own pass, no extra scan).
    """
    how = {"null": "left", "drop": "inner", "error": "left"}[missing]
    right = dim.select(F.col(dim_key).alias("__lookup_key"), *columns)
    right = broadcast_if_small(right, max_broadcast_rows)
    joined = fact.join(right, fact[fact_key] == right["__lookup_key"], how)
    if missing == "error":
        unmatched = F.col("__lookup_key").isNull() & fact[fact_key].isNotNull()
        message = F.concat(F.lit(f"no {dim_key} for {fact_key} "), fact[fact_key].cast("string"))
        # A filter, unlike an unused column, is never pruned by the optimizer.
        joined = joined.where(F.when(unmatched, F.raise_error(message)).otherwise(F.lit(True)))
    return joined.drop("__lookup_key")


def sorted_value_lists(df: DataFrame, key: str, value: str, key_name: str, out: str) -> DataFrame:
    """One row per key with all its values in ascending order, duplicates kept.

    Rows are first reduced to (key, value, multiplicity), combined map-side, so a key carried
    by a third of all rows is never shuffled row by row; the list is rebuilt from the counts
    with ``array_repeat``.
    """
    counted = df.groupBy(F.col(key).alias(key_name), F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    return counted.groupBy(key_name).agg(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("__v", "__n"))),
            lambda s: F.array_repeat(s["__v"], s["__n"].cast("int")),
        )).alias(out)
    )


def cogroup_lists(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_value: str, right_value: str, key_name: str,
                  left_name: str, right_name: str) -> DataFrame:
    """One row per key present on either side with the sorted value lists of both sides;
    absent sides give empty lists."""
    lhs = sorted_value_lists(left, left_key, left_value, key_name, left_name)
    rhs = sorted_value_lists(right, right_key, right_value, key_name, right_name)
    joined = lhs.join(rhs, key_name, "full")
    return joined.select(
        key_name,
        F.coalesce(left_name, F.array().cast(lhs.schema[left_name].dataType)).alias(left_name),
        F.coalesce(right_name, F.array().cast(rhs.schema[right_name].dataType)).alias(right_name),
    )


def nested_pairs(left: DataFrame, right: DataFrame, condition_keys: tuple[str, str],
                 left_name: str, right_name: str, broadcast_right: bool = True) -> DataFrame:
    """Inner join keeping each side's whole row as one struct column (``joinWith``)."""
    lk, rk = condition_keys
    l_df = left.select(F.struct(*left.columns).alias(left_name), F.col(lk).alias("__lk"))
    r_df = right.select(F.struct(*right.columns).alias(right_name), F.col(rk).alias("__rk"))
    if broadcast_right:
        r_df = broadcast_if_small(r_df)
    return l_df.join(r_df, F.col("__lk") == F.col("__rk"), "inner").select(left_name, right_name)


def join_audit(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Row counts of both sides, of their inner equi-join and of unmatched left rows.

    Computed from per-key counts (sum over keys of left count times right count), so the
    join itself is never materialised and hot keys are combined map-side.
    """
    lc = left.groupBy(F.col(left_key).alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(F.col(right_key).alias("__k")).agg(F.count(F.lit(1)).alias("__r"))
    both = lc.join(rc, lc["__k"].eqNullSafe(rc["__k"]), "full").select(
        F.coalesce(lc["__k"], rc["__k"]).alias("__k"),
        F.coalesce("__l", F.lit(0)).alias("__l"),
        F.coalesce("__r", F.lit(0)).alias("__r"),
    )
    # Null keys never match in an equi-join.
    matchable = F.col("__k").isNotNull()
    return both.agg(
        F.sum("__l").cast("bigint").alias("item_rows"),
        F.sum("__r").cast("bigint").alias("product_rows"),
        F.coalesce(F.sum(F.when(matchable, F.col("__l") * F.col("__r"))), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(~matchable | (F.col("__r") == 0), F.col("__l"))), F.lit(0)).cast("bigint")
        .alias("unmatched_item_rows"),
    ).select(
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce("product_rows", F.lit(0)).cast("bigint").alias("product_rows"),
        "joined_rows", "unmatched_item_rows",
    )


def keys_absent_from(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key matches no ``other`` row (``subtractByKey``).

    The other side is first reduced to its distinct keys, which removes skew and usually
    shrinks it enough for a broadcast.
    """
    keys = other.select(F.col(other_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["__k"], "left_anti")


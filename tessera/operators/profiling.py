"""Single-pass column profiles.

Each profile is one aggregate over one scan: per-column counters are computed side by side
in a single ``agg`` and then turned into rows with ``stack``, instead of one job per column.
Value frequencies unpivot the columns first and group once on (column, value), which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(df: DataFrame, names: Sequence[str], value_cols: Sequence[Sequence[str]], out: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per name: (name, *values) in the given order."""
    width = len(out)

    def literal(name: str) -> str:
        return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"

    args = ", ".join(
        f"{literal(n)}, " + ", ".join(f"`{c}`" for c in cols) for n, cols in zip(names, value_cols)
    )
    return df.selectExpr(f"stack({len(names)}, {args}) AS (`column_name`, " +
                         ", ".join(f"`{o}`" for o in out) + ")").select("column_name", *out[:width])


def per_column_counts(df: DataFrame, predicate: Callable[[Column], Column], out: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column (in table order): rows where ``predicate(column)`` holds."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(predicate(F.col(c))).alias(f"__{i}") for i, c in enumerate(cols)])
    return _stack(wide, cols, [[f"__{i}"] for i in range(len(cols))], [out])


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count of every column; columns without nulls report 0."""
    return per_column_counts(df, lambda c: c.isNull(), "nulls", columns)


def token_profile(df: DataFrame, token: str = "?", columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value, as text, contains ``token``; numeric columns use their decimal text."""
    counted = per_column_counts(df, lambda c: F.coalesce(c.cast("string").contains(token), F.lit(False)),
                                "rows_with_token", columns)
    return counted.withColumn("has_token", F.col("rows_with_token") > 0)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of every (column, value) pair over the given (string) columns."""
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def numeric_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max of each column, one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return _stack(wide, columns, [[f"n{i}", f"m{i}", f"s{i}", f"lo{i}", f"hi{i}"] for i in range(len(columns))],
                  ["n", "mean", "stddev", "min_value", "max_value"])


def text_profile(df: DataFrame, tests: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per (string) column: how many values pass each test, and ``max_length``, the
    characters of the longest value (0 when there is none)."""
    aggs, names = [], []
    for i, c in enumerate(df.columns):
        values = {f"{name} {i}": F.count_if(test(F.col(c))) for name, test in tests.items()}
        values[f"max_length {i}"] = F.coalesce(F.max(F.length(c)), F.lit(0))
        aggs += [v.alias(name) for name, v in values.items()]
        names.append(list(values))
    return _stack(df.agg(*aggs), df.columns, names, [*tests, "max_length"])

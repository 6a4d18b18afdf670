"""Rule-based cleaning: trimming, label normalisation, sentinel and rare-class filters,
category merges, default filling.

Every rule is a Column expression applied in one projection or one filter, so a whole
cleaning run is a single scan with whole-stage code generation. Counts of rare values are
aggregated map-side and joined back to the rows through a size-checked broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import broadcast_if_small


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of a DataFrame."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove surrounding spaces from every string column (or the named ones)."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def strip_suffix(c: str | Column, suffix: str) -> Column:
    """Remove one literal ``suffix`` at the end of the text, if present."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, re.escape(suffix) + "$", "")


def any_contains(columns: Sequence[str], token: str) -> Column:
    """True when any of the columns contains ``token``; null values count as not containing."""
    return _or([F.coalesce(F.col(c).contains(token), F.lit(False)) for c in columns])


def contains_any_of(rules: Mapping[str, Sequence[str]], ignore_case: bool = False) -> Column:
    """True when some column contains one of its listed substrings (case-sensitive by default)."""
    terms = []
    for col, values in rules.items():
        for v in values:
            c = F.lower(F.col(col)) if ignore_case else F.col(col)
            terms.append(F.coalesce(c.contains(v.lower() if ignore_case else v), F.lit(False)))
    return _or(terms)


def _or(terms: Sequence[Column]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | t
    return out


def recode(c: str, groups: Mapping[str, Sequence[str]]) -> Column:
    """Replace listed values by their group name; unlisted values pass through."""
    expr = None
    for new, olds in groups.items():
        cond = F.col(c).isin(list(olds))
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return F.col(c) if expr is None else expr.otherwise(F.col(c))


def blank_to_default(c: str, default: str) -> Column:
    """``default`` when the value is null or only spaces, else the value unchanged."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(default)).otherwise(F.col(c))


def rare_value_filter(df: DataFrame, columns: Sequence[str], min_count: float | None = None,
                      per_million: float | None = None) -> DataFrame:
    """Keep rows whose value in every one of ``columns`` occurs at least ``min_count`` times,
    or, with ``per_million``, at least that many times per million rows (and at least once).

    Counts come from one unpivoted aggregate, which also yields the row total, so no extra
    pass is needed for a relative cutoff. Only the rare (column, value) pairs are kept, and
    each column's rare set is anti-joined to the rows, broadcast when its size is proven small
    and shuffled (with adaptive skew splitting) otherwise.
    """
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    # The counts are used several times below: checkpoint them (to the shared checkpoint
    # folder) so the counting aggregate runs once.
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    if per_million is not None:
        total = counts.where(F.col("column_name") == columns[0]).agg(F.sum("n")).first()[0] or 0
        min_count = max(1.0, per_million * total / 1_000_000)
    rare = counts.where(F.col("n") < F.lit(float(min_count))).select("column_name", "value")
    out = df
    for c in columns:
        rare_c = rare.where(F.col("column_name") == c).select(F.col("value").alias("__rare"))
        rare_c = broadcast_if_small(rare_c)
        # Null values never match the anti join, and a null is never counted as rare.
        out = out.join(rare_c, out[c].cast("string") == rare_c["__rare"], "left_anti")
    return out

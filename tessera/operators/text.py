"""Token and character counting over text columns.

Tokens come from splitting on single spaces with ``split(..., -1)``: empty tokens (blank
lines, doubled, leading or trailing spaces) are real tokens, and an empty line is one empty
token. Counting explodes the tokens and groups them; the partial aggregate before the
shuffle collapses very frequent tokens (such as the empty one) map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import characters, space_tokens


def tokens(df: DataFrame, col: str, lower: bool = False, out: str = "word") -> DataFrame:
    """One row per space-separated token of ``col`` (other columns dropped)."""
    text: Column = F.lower(F.col(col)) if lower else F.col(col)
    return df.select(F.explode(space_tokens(text)).alias(out))


def word_counts(df: DataFrame, col: str, lower: bool = False, drop: Sequence[str] = ()) -> DataFrame:
    """Distinct tokens with their number of occurrences, optionally lower-cased and with the
    ``drop`` tokens removed."""
    words = tokens(df, col, lower=lower)
    if drop:
        words = words.where(~F.col("word").isin(list(drop)))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def corpus_size(df: DataFrame, col: str) -> DataFrame:
    """Lines, tokens and distinct tokens in one aggregate over the positioned tokens.

    Every line yields at least one token, so the tokens at position 0 count the lines.
    """
    toks = df.select(F.posexplode(space_tokens(col)).alias("pos", "word"))
    return toks.agg(
        F.count_if(F.col("pos") == 0).alias("lines"),
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("word").alias("distinct_tokens"),
    )


def char_counts(df: DataFrame, col: str, upper: bool = True) -> DataFrame:
    """Frequency of each character (code point) of the, optionally upper-cased, text."""
    text = F.upper(F.col(col)) if upper else F.col(col)
    chars = df.select(F.explode(characters(text)).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("count"))

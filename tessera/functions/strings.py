"""String expressions for tokens and word-level capitalisation.

Built from ``split`` / ``transform`` / ``array_join`` so they stay JVM-side. Case mapping
uses Spark's ``upper`` / ``lower``, i.e. Java's locale-independent Unicode rules
('İ' lower-cases to 'i' plus a combining dot, 'ı' upper-cases to 'I').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: str | Column) -> Column:
    """Split on every single space character; empty tokens are kept, '' gives ['']."""
    return F.split(_col(c), " ", -1)


def _map_words(c: str | Column, fn) -> Column:
    return F.array_join(F.transform(space_tokens(c), fn), " ")


def capitalize_words(c: str | Column) -> Column:
    """Upper-case the first character of every space-separated word, leave the rest as is.

    Spacing is preserved exactly (runs of spaces give empty words); null stays null.
    """
    return _map_words(c, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 2147483647)))


def title_words(c: str | Column) -> Column:
    """First character of every space-separated word upper-cased, the rest lower-cased.

    Unlike ``initcap`` this upper-cases the first character itself, so 'İZMİR' keeps its
    dotted capital: 'İzmi̇r'.
    """
    return _map_words(c, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 2147483647))))


def characters(c: str | Column) -> Column:
    """Array of the code points of a string as one-character strings; '' gives []."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)

"""Set operations with bag semantics where the report needs them.

``DataFrame.subtract`` removes duplicates and ``exceptAll`` removes one copy per match;
``subtract_keep_duplicates`` removes every row that has any equal row on the other side and
keeps all copies of the rest, as a key-wise subtraction does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` equal (nulls equal) to no row of ``right``; duplicates of the kept
    rows stay. ``right`` is reduced to distinct rows first, so repeated rows there cost
    nothing in the join."""
    other = right.distinct().select(*[F.col(c).alias(f"__r{i}") for i, c in enumerate(left.columns)])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(other[f"__r{i}"]) for i, c in enumerate(left.columns)])
    return left.join(other, cond, "left_anti")

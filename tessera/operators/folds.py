"""Folding the rows of each group with functions of the caller's own."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Groups whose states a task holds before it hands them on.
HELD_STATES = 100_000


@dataclass(frozen=True)
class Fold:
    """A user-defined aggregate. ``add`` takes a state and the values of a row, ``merge`` two states of
    the same group; both return a state. ``start`` makes the state of no rows, and ``finish`` turns the
    last state into the values of the result. States are pickled between tasks.

    Rows come in any order, and states are merged in any order and grouping, so neither may matter.
    """

    start: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Sequence]


def fold_groups(df: DataFrame, keys: Sequence[str], values: Sequence[str], fold: Fold, result: str) -> DataFrame:
    """One row per group of ``keys`` with the columns of ``result`` (names and types, as in DDL).

    Every task first folds the rows that it has, and only the states are shuffled. So a group with a large
    part of all rows is folded in many tasks, and no task gets more than one state of it from each. Null
    keys form groups like any other. No rows give no groups.
    """
    keys, values = list(keys), list(values)
    key_fields = [df.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField("fold state", T.BinaryType())])
    final = T.StructType([*key_fields, *T.StructType.fromDDL(result)])
    arrow_partial, arrow_final = to_arrow_schema(partial), to_arrow_schema(final)

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(schema.types)], schema=schema)

    def states(held: dict) -> pa.RecordBatch:
        return batch([(*key, pickle.dumps(state)) for key, state in held.items()], arrow_partial)

    def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for rows in batches:
            columns = [rows.column(i).to_pylist() for i in range(len(keys) + len(values))]
            for row in zip(*columns):
                key = row[:len(keys)]
                held[key] = fold.add(held[key] if key in held else fold.start(), *row[len(keys):])
            if len(held) >= HELD_STATES:
                yield states(held)
                held = {}
        yield states(held)

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # States of a group come one after the other.
        current, state = None, None
        for rows in batches:
            done = []
            for *key, packed in zip(*(column.to_pylist() for column in rows.columns)):
                if key == current:
                    state = fold.merge(state, pickle.loads(packed))
                else:
                    done += [(*current, *fold.finish(state))] if current is not None else []
                    current, state = key, pickle.loads(packed)
            yield batch(done, arrow_final)
        if current is not None:
            yield batch([(*current, *fold.finish(state))], arrow_final)

    partly = df.select(*keys, *[F.col(v).alias(f"value {i}") for i, v in enumerate(values)]).mapInArrow(fold_rows, partial)
    return partly.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge_states, final)

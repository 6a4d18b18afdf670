"""Adding columns to a table batch by batch, for work that Spark's own functions can't express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Makes the function that computes the new columns; called once in each task, so that models
# and tables are set up there and never travel with the rows.
Factory = Callable[[], Callable[[list], Sequence[pa.Array]]]

SLICE_BYTES = 4 << 20


def append_columns(df: DataFrame, source: str, factory: Factory, fields: T.StructType,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Compute ``fields`` from column ``source`` and append them to the columns ``keep``
    (default: all).

    An input column that has the name of a new one is replaced. Rows stay in their partition
    and order; nothing is shuffled. Batches are cut to about 4 MB of text, so memory follows
    the largest row and not the batch length.
    """
    new = set(fields.fieldNames())
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    position = len(kept)
    # The source travels once more under its own position, as a kept column or a replaced one.
    packed = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{source}`"].alias("source value"))
    schema = T.StructType([packed.schema[c] for c in kept] + list(fields))
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = factory()
        for whole in batches:
            for batch in slices(whole):
                columns = [batch.column(i) for i in range(position)]
                yield pa.RecordBatch.from_arrays([*columns, *compute(batch.column(position).to_pylist())], names)
        # The Python worker lives on for other tasks; its spare memory would count against them.
        pa.default_memory_pool().release_unused()

    return packed.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` each."""
    step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, SLICE_BYTES)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)

"""Finding near copies of texts by SimHash fingerprints that differ in few bits.

The search uses a covering code. A fingerprint is cut into blocks, so many that two fingerprints
within the allowed distance differ by at most one bit in some block. The words of a Hamming code
are the anchors of a block: every value lies within one bit of exactly one anchor, its home, and
whatever is one bit away from it lies within two bits of that anchor. So each fingerprint is
copied to all anchors within two bits, and at each anchor those at home meet all that came.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.llm.components import LinkThinner, connected_components
from tessera.operators.joins import broadcast_if_small
from tessera.session import saved
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints at one anchor that a task compares; the work of larger ones is cut into cells.
CELL_ROWS = 20_000

FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z read as lower case; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    first, last = [0, *ends], ends[min(shingle, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(first, last)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def add_fingerprints(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                     shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``fingerprint`` (a long) to the columns ``keep``; null and empty texts have 0."""

    def factory():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return append_columns(df, text_col, factory, FINGERPRINT, keep)


def anchors(value: Column, check_bits: int) -> tuple[Column, Column]:
    """The home anchor of a block's value and the other anchors within two bits of it.

    The Hamming code with this many check bits numbers its bits from 1; the numbers of the bits
    set in a code word cancel out. What is left over for another value names the bit to flip.
    """
    length = (1 << check_bits) - 1
    parities = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> bit & 1) for bit in range(check_bits)]
    rest = reduce(lambda a, b: a + b, (
        F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(mask))) % 2, bit) for bit, mask in enumerate(parities))).cast("int")
    flip = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i - 1)
    home = F.when(rest == 0, value).otherwise(value.bitwiseXOR(flip(rest)))
    pairs = F.filter(F.sequence(F.lit(1), F.lit(length)), lambda i: i < i.bitwiseXOR(rest))
    others = F.transform(pairs, lambda i: value.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(rest))))
    return home, F.when(rest == 0, F.array().cast("array<bigint>")).otherwise(others)


def replicas(codes: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint at each of its anchors: ``block``, ``anchor``, ``home``, ``code``."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    check_bits = (width + 1).bit_length() - 1
    values = F.array(*[F.struct(F.lit(b).alias("block"), F.shiftrightunsigned("code", b * width).bitwiseAND(
        F.lit((1 << ((1 << check_bits) - 1)) - 1)).alias("value")) for b in range(blocks)])
    cut = codes.select("code", F.inline(values))
    home, others = anchors(F.col("value"), check_bits)
    return cut.select("code", "block", F.posexplode(F.concat(F.array(home), others)).alias("place", "anchor")).select(
        "block", "anchor", (F.col("place") == 0).alias("home"), "code")


def deal_cells(placed: DataFrame, cell_rows: int) -> DataFrame:
    """Lay a grid over each anchor with more than ``cell_rows`` fingerprints. One at home goes to
    all cells of a row to compare others, and every one goes to all cells of a column to be
    compared, so that any two still meet in exactly one cell, and no task gets a whole anchor."""
    crowded = saved(placed.groupBy("block", "anchor").count().where(F.col("count") > cell_rows).select(
        "block", "anchor", F.ceil(F.col("count") / cell_rows).cast("int").alias("side")))
    side = F.coalesce("side", F.lit(1))
    line = F.sequence(F.lit(0), side - 1)
    own = F.pmod(F.xxhash64("code"), side).cast("int")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    cells = F.array_union(F.when(F.col("home"), F.transform(line, lambda i: cell(own, i))).otherwise(F.array()),
                          F.transform(line, lambda i: cell(i, own)))
    dealt = placed.join(broadcast_if_small(crowded), ["block", "anchor"], "left")
    return dealt.select("block", "anchor", "code", (F.col("home")).alias("home"), own.alias("own"), F.inline(cells)).select(
        "block", "anchor", "row", "column", (F.col("home") & (F.col("row") == F.col("own"))).alias("compares"),
        (F.col("column") == F.col("own")).alias("compared"), "code")


def link_cell(code: np.ndarray, compares: np.ndarray, compared: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within one cell that connect the same fingerprints as all its links do."""
    left, right = code[compares], code[compared]
    thinner, links = LinkThinner(len(right)), []
    step = max(1, (1 << 22) // max(1, len(right)))
    for start in range(0, len(left), step):
        some = left[start:start + step, None]
        near = (np.bitwise_count(some ^ right) <= max_bits) & (some != right)
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            chosen = thinner.pick(start + i, np.flatnonzero(near[i]))
            links += [(int(left[start + i]), x) for x in right[chosen].tolist()]
    return links


def link_codes(codes: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``code``) within ``max_bits`` bits, so
    many that they connect all that are linked."""
    key = ["block", "anchor", "row", "column"]
    dealt = deal_cells(replicas(codes, max_bits), cell_rows)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            cell = np.stack([table[k].to_numpy() for k in key], axis=1)
            starts = np.concatenate([[0], np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1]) if len(cell) else []
            # The last cell may go on in the next batch.
            yield from links_of(table.slice(0, int(starts[-1])) if len(starts) else table, starts)
            held = table.slice(int(starts[-1])).combine_chunks() if len(starts) else None
        if held is not None:
            yield from links_of(held, np.array([0, held.num_rows]))

    def links_of(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            code = table["code"].to_numpy().view(np.uint64)
            compares, compared = table["compares"].to_numpy(), table["compared"].to_numpy()
            busy = np.flatnonzero((np.diff(starts) > 1) & np.logical_or.reduceat(compares, starts[:-1]))
            links = [link for i in busy.tolist() for link in link_cell(
                *(x[starts[i]:starts[i + 1]] for x in (code, compares, compared)), max_bits)]
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def group_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per input row: its id as ``doc_id``, its ``fingerprint`` (a long), and as
    ``component_id`` the smallest id of the group that its links lead to.

    Texts link if their fingerprints differ by at most ``max_bits`` bits. Null and empty texts
    have fingerprint 0 and link like any other. Rows with a null id belong to groups but never
    name one; a group of only such rows has a null ``component_id``. Repeated rows are kept.
    Other columns are not read. Equal fingerprints are searched for once.
    """
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    docs = saved(add_fingerprints(docs, keep=["doc_id"], shingle=shingle))
    codes = saved(docs.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_codes(codes.select("code"), max_bits, cell_rows))
    grouped = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return docs.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and the smallest id of its group."""
    groups = group_near_copies(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

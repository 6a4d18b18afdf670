"""Mining hard negatives: for an anchor and one of its nearest vectors of the same label, vectors of
other labels that score almost as high.

Vectors are dealt into blocks of bounded size. A block keeps, for each dimension, its rows in the order
of that component, and answers an anchor by the threshold algorithm: it reads every dimension's order
from the end that suits the sign of the anchor's component, scores whatever row comes up, and stops
once no row that hasn't come up can reach the results any more. The last few rows are scored without
waiting until they come up. Scores are whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved

# Positives of an anchor, and negatives of each positive.
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive, in hundredths, and no more than it.
LEAST_SHARE = 80

BLOCK_ROWS = 20_000
# Smaller blocks than that are only made to keep all tasks busy, down to this size.
LEAST_BLOCK_ROWS = 2_000
# Rows that are first read from each dimension's order; doubled until the search can stop.
FIRST_DEPTH = 16
# Whole numbers that a double holds exactly, so that scores may be computed in doubles.
EXACT = 1 << 53
# Components below this keep their place; so scores of up to 8,192 components fit a long.
LARGEST = 1 << 24


class SortedLists:
    """The rows of one block, and their order in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.orders = np.argsort(vectors, axis=0, kind="stable")
        self.largest = int(np.abs(vectors).max(initial=0))

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < EXACT:
            return (self.vectors[rows].astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
             ) -> list[np.ndarray]:
        """For each window of scores, from ``lows`` to ``highs``, the places of the ``k`` best allowed
        rows within it: higher scores first, then smaller ids."""
        rising = anchor < 0
        used = np.flatnonzero(anchor)
        left = allowed.copy()
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, results = 0, [np.empty(0, np.int64)] * len(lows)
        open_windows = list(range(len(lows)))
        while open_windows:
            last, depth = depth, min(len(self.ids), max(FIRST_DEPTH, 2 * depth))
            if len(used):
                # The best ends of the orders: low components where the anchor's is negative.
                ends = np.where(rising[used], self.orders[last:depth, used],
                                self.orders[len(self.ids) - depth:len(self.ids) - last, used][::-1])
                threshold = int(self.vectors[ends[-1], used] @ anchor[used])
                came = np.zeros(len(self.ids), bool)
                came[ends.ravel()] = True
            else:  # an anchor of zeros scores 0 with every row
                came, threshold, depth = np.ones(len(self.ids), bool), 0, len(self.ids)
            # Reading on takes as many rows again from each order: more than are left, if these are few.
            if np.count_nonzero(left & ~came) <= depth:
                came = left
            new = np.flatnonzero(left & came)
            left = left & ~came
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.scores(anchor, new)])
            for window in list(open_windows):
                inside = np.flatnonzero((scores >= lows[window]) & (scores <= highs[window]))
                first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
                # A row that hasn't come up scores the threshold at most; equal scores may still win by id.
                least = scores[first[-1]] if len(first) == k else lows[window]
                if not left.any() or threshold < least:
                    results[window] = np.stack([rows[first], scores[first]], axis=1)
                    open_windows.remove(window)
        return results


def ask_blocks(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Answer every anchor in every block of ``vectors``: the ``k`` best rows (``id`` and ``score``) in
    each of the anchor's ``windows``, among rows of the anchor's label or among all others. A window
    holds the scores from ``low`` to ``high`` and belongs to a positive (``positive_id`` and
    ``positive_score``)."""
    blocks = vectors.select("length", "blocks").distinct()
    everywhere = anchors.drop("blocks", "block").join(blocks, "length").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["length", "block", "id", "label", "vector", "windows"]
    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    rows = vectors.withColumn("windows", none).select(columns).union(everywhere.select(columns))
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def answers(lists: SortedLists, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list
                ) -> Iterator[tuple]:
        for anchor, label, vector, asked in zip(ids.tolist(), labels.tolist(), vectors, windows):
            allowed = (lists.labels == label) & (lists.ids != anchor) if same_label else lists.labels != label
            low, high = (np.array([w[name] for w in asked], np.int64) for name in ("low", "high"))
            for window, best in zip(asked, lists.best(vector, allowed, low, high, k)):
                yield from ((anchor, window["positive_id"], window["positive_score"], int(lists.ids[row]), score)
                            for row, score in best.tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, lists = None, [], None
        for batch in batches:
            asks = batch["windows"].is_valid().to_pylist()
            keys = list(zip(batch["length"].to_pylist(), batch["block"].to_pylist(), asks))
            borders = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for start, end in zip(borders, [*borders[1:], len(keys)]):
                part = batch.slice(start, end - start)
                values = (part["id"].to_numpy(), part["label"].to_numpy(), part["vector"].flatten().to_numpy().reshape(end - start, -1))
                if keys[start][:2] != current:
                    current, parts, lists = keys[start][:2], [], None
                if not asks[start]:
                    parts.append(values)
                elif parts:
                    lists = lists or SortedLists(*(np.concatenate(c) for c in zip(*parts)))
                    found = list(answers(lists, *values, part["windows"].to_pylist()))
                    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(5)], schema=schema)

    key = ["length", "block"]
    # The rows of a block come before those that ask.
    return rows.repartition(*key).sortWithinPartitions(*key, F.col("windows").isNotNull()).mapInArrow(
        search, ", ".join(f"{name} long" for name in names))


def first_rows(found: DataFrame, key: list[str], k: int) -> DataFrame:
    """The ``k`` best answers for each key with their ``rank``, from the best of each block."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def in_blocks(df: DataFrame, id_col: str, vector_col: str, label_col: str, anchor_col: str, scale: int) -> DataFrame:
    """Usable rows with whole-number components, dealt evenly into blocks for each vector length."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                     F.col(vector_col).alias("raw"), F.coalesce(anchor_col, F.lit(False)).alias("asks"))
    fits = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0) & fits)
    whole = usable.select("id", F.struct("label", F.transform("raw", lambda x: F.floor(x.cast("double") * scale)).alias(
        "vector"), "asks").alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    whole = saved(whole.withColumn("length", F.size("vector")))
    tasks = df.sparkSession.sparkContext.defaultParallelism
    needed = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.least(F.lit(tasks), F.ceil(F.col("n") / LEAST_BLOCK_ROWS)))
    sizes = whole.groupBy("length").agg(F.count("*").alias("n")).select("length", needed.cast("int").alias("blocks"))
    return whole.join(sizes, "length").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def mine_hard_negatives(df: DataFrame, anchor_col: str, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256) -> DataFrame:
    """For each row whose ``anchor_col`` is true, and each of its best-scoring other rows of the same
    label (``positive_id``): the rows of other labels that score highest without scoring more than the
    positive or less than a set share of it, as ``negative_id`` by ``rank``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down. Equal scores come in the order of ids. Rows without an id or label, and vectors that
    are null, empty, or hold a null, a NaN or a component whose scaled value is 2^24 or more, take no
    part. Only vectors of equal length are compared. Of rows that share an id, the one with the smallest
    label and vector counts. Other columns are not read.
    """
    vectors = saved(in_blocks(df, id_col, vector_col, label_col, anchor_col, scale))
    anchors = vectors.where("asks")
    window = "struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>"
    every_score = F.array(F.struct(F.lit(None), F.lit(None), F.lit(-(1 << 62)), F.lit(1 << 62)).cast(window))
    near = first_rows(ask_blocks(vectors, anchors.withColumn("windows", every_score), True, POSITIVES), ["anchor_id"], POSITIVES)

    # Rounded up, which keeps to whole numbers. Below zero, no score is both above the share and below the positive.
    low = F.expr(f"({LEAST_SHARE} * score + 99) div 100")
    windows = saved(near.where("score >= 0").select("anchor_id", F.struct(
        F.col("id"), F.col("score"), low, F.col("score")).cast(window).alias("window")).groupBy("anchor_id").agg(
        F.collect_list("window").alias("windows")))
    asking = anchors.join(windows.withColumnRenamed("anchor_id", "id"), "id")
    hard = first_rows(ask_blocks(vectors, asking, False, NEGATIVES), ["anchor_id", "positive_id", "positive_score"], NEGATIVES)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))

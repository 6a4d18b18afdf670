"""Finding near copies among embeddings: vectors of one label whose cosine reaches a threshold.

Equal vectors are searched for once. The others of a label are dealt into shards of bounded size.
A task builds a hierarchical navigable small-world graph over one shard and searches it for the
vectors of a few shards, in a stream; together the tasks query every shard with every vector of
its label. Every pair found is checked by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import LinkThinner, connected_components
from tessera.llm.hnsw import BATCH, LINKS, SmallWorld
from tessera.operators.joins import broadcast_if_small
from tessera.session import saved
from tessera.sources.tables import read_table

MIN_COSINE = 0.98
SHARD_ROWS = 50_000
# Shards whose vectors one task searches for in its own shard.
QUERY_SHARDS = 4
FIRST_BEAM = 32
AUDIT_QUERIES = 512
# Single-precision cosines this far below the threshold are still checked in double precision.
MARGIN = 1e-4


class AuditedShard:
    """The vectors of one shard, their graph, and a beam wide enough to find what is there, if any is."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, min_cosine: float):
        order = np.random.default_rng(0).permutation(len(ids))
        self.ids, self.vectors, self.copies = ids[order], vectors[order].astype(np.float64), copies[order]
        self.min_cosine = min_cosine
        self.exact = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.units = self.exact.astype(np.float32)
        self.graph = SmallWorld(self.units)
        self.thinner = LinkThinner(len(ids))
        self.beam = self.audited_beam()

    def audited_beam(self) -> int | None:
        """Widen the beam until the search finds all that a full comparison finds, for a sample of
        the shard's vectors and for made-up neighbours that lie exactly at the threshold. None if
        comparing with the whole shard is as cheap as the beam that would be needed."""
        rng = np.random.default_rng(1)
        # The search enters through the upper layers, so vectors there are found more easily.
        lowest = np.arange(len(self.graph.layers[-2]) if len(self.graph.layers) > 1 else 0, len(self.ids))
        sample = self.exact[rng.choice(lowest, min(AUDIT_QUERIES, len(lowest)), replace=False)]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
        made_up = self.min_cosine * sample + (1 - self.min_cosine ** 2) ** 0.5 * aside
        queries = np.concatenate([sample, made_up]).astype(np.float32)
        linked = [np.flatnonzero(self.units @ q >= self.min_cosine - MARGIN / 10) for q in queries]
        beam = FIRST_BEAM
        while beam < len(self.ids):
            parts = [self.graph.search(queries[i:i + BATCH], beam) for i in range(0, len(queries), BATCH)]
            # A beam full of vectors above the threshold is settled by a full comparison.
            if all(near[-1] >= self.min_cosine - MARGIN or np.isin(there, found).all() for there, found, near in zip(
                    linked, *(np.concatenate(x) for x in zip(*parts)))):
                return beam
            beam *= 2
            if beam * 2 * LINKS >= len(self.ids):  # each vector in the beam has its links looked at
                break
        return None

    def links(self, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, int | None, int]]:
        """For each query its number of links here, as (id, null, number), and pairs of ids that
        connect all that are linked, as (id, id, 0)."""
        exact = vectors.astype(np.float64)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        units = exact.astype(np.float32)
        if self.beam is None:
            full = np.ones(len(ids), bool)
        else:
            found, near = self.graph.search(units, self.beam)
            full = near[:, -1] >= self.min_cosine - MARGIN
        for i, id_ in enumerate(ids.tolist()):
            # More may lie beyond a beam that is full of links, or no beam will do: compare with the whole shard.
            candidates = np.flatnonzero(self.units @ units[i] >= self.min_cosine - MARGIN) if full[i] else \
                found[i][near[i] >= self.min_cosine - MARGIN]
            linked = candidates[self.exact[candidates] @ exact[i] >= self.min_cosine]
            # A vector meets itself in its own shard; its copies are links of each other.
            total = int(self.copies[linked].sum()) - bool((self.ids[linked] == id_).any())
            if total:
                yield id_, None, total
            others = linked[self.ids[linked] != id_]
            if len(others):
                yield from ((id_, other, 0) for other in self.ids[self.thinner.pick(id_, others)].tolist())


def search_shards(rows: DataFrame, key: list[str], min_cosine: float) -> DataFrame:
    """Build and search the shards: rows with ``is_query`` false make up the shard of their key
    and come before those that are searched for."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in [*key, "is_query"]], axis=1).astype(np.int64)
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]]) if len(keys) else [0]
            for a, b in zip(starts[:-1], starts[1:]):
                part = batch.slice(a, b - a)
                vectors = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                columns = part.column("id").to_numpy(), vectors, part.column("copies").to_numpy()
                if tuple(keys[a, :-1]) != current:
                    current, parts, shard = tuple(keys[a, :-1]), [], None
                if not keys[a, -1]:
                    parts.append(columns)
                    continue
                if shard is None:
                    shard = AuditedShard(*(np.concatenate(c) for c in zip(*parts)), min_cosine)
                for start in range(0, b - a, BATCH):
                    links = list(shard.links(*(c[start:start + BATCH] for c in columns)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[i] for x in links], pa.int64()) for i in range(3)], schema=schema)

    return rows.repartition(*key).sortWithinPartitions(*key, "is_query").mapInArrow(search, "a long, b long, links long")


def group_near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                       min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` (other vectors of its label and length within
    the threshold), ``component_id`` (the smallest id that links lead to) and ``kept`` (whether the
    row names its component).

    Rows without an id or label, and vectors that are null, empty, zero or hold a null, NaN or
    infinite value, link with nothing and are components of their own. Repeated rows count as
    copies of each other; rows that share an id share links and component. Other columns are not
    read.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("embedding"),
                     F.col(label_col).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("id").isNotNull() & F.col("label").isNotNull()
    groups = rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    groups = saved(groups.withColumn("space", F.xxhash64("label", F.size("embedding"))))

    sizes = saved(groups.groupBy("space").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")))
    dealt = groups.join(broadcast_if_small(sizes), "space").withColumn("own", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    line = lambda last: F.explode(F.sequence(F.lit(0), last))
    columns = ["space", "shard", "part", "is_query", "id", "copies", "embedding"]
    built = dealt.withColumn("part", line(F.floor((F.col("shards") - 1) / QUERY_SHARDS).cast("int"))).withColumn(
        "shard", F.col("own")).withColumn("is_query", F.lit(False))
    asked = dealt.withColumn("shard", line(F.col("shards") - 1)).withColumn(
        "part", F.floor(F.col("own") / QUERY_SHARDS).cast("int")).withColumn("is_query", F.lit(True))
    found = saved(search_shards(built.select(columns).union(asked.select(columns)), ["space", "shard", "part"], min_cosine))

    components = connected_components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    named = groups.select("label", "embedding", F.col("id").alias("first_id")).join(links, "first_id", "left").join(
        components.withColumnRenamed("node", "first_id"), "first_id", "left")
    out = rows.join(named, ["label", "embedding"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_copies(spark, folder: str) -> DataFrame:
    """Per vector: its links at a cosine of 0.98 or more, its group, and whether it stays."""
    return group_near_vectors(read_table(spark, folder, "embeddings"))

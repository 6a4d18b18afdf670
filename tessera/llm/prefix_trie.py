"""The tree of conversations that begin alike: one node for every distinct sequence of first turns.

The first turns of a conversation are told apart by a digest, so whether two conversations agree up to
some depth is one comparison. Tasks insert conversations in batches into z-fast tries. Such a trie has
a node only where conversations part or end. It finds each node in a table under its handle, the
digest at the depth within the node's edge that divides by the highest power of two. A search over
depths by such numbers leads to the place where a new conversation leaves the trie, with a number of
look-ups that grows with the logarithm of its length. Edges are then expanded to a node for each depth,
and the nodes of all batches are merged by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import with_row_index
from tessera.session import checkpoint_root, saved

# A longer conversation is cut into stretches of so many turns, which may go to different tasks.
STRETCH_TURNS = 1024
# Turns that one trie takes in before its nodes are handed on.
BATCH_TURNS = 200_000
# Conversation ids that are first joined to one text, by their distance.
PIECE_IDS = 4096

KEY = ["a", "b"]
PARENT = ["parent_a", "parent_b"]


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that divides by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """An edge and the node at its end: the depths above ``low`` and up to ``high`` of the stretch
    whose digests begin at ``start``."""

    __slots__ = ("start", "low", "high", "parent", "members", "first")

    def __init__(self, start: int, low: int, high: int, parent: Node | None):
        self.start, self.low, self.high, self.parent = start, low, high, parent
        self.members, self.first = 0, None


class ZFastTrie:
    """A compacted trie of stretches of conversations, each a run of ``digests`` from a start on."""

    def __init__(self, digests: Sequence):
        self.digests = digests
        self.roots: dict = {}
        self.handles: dict = {}
        self.branches: dict = {}
        self.nodes: list[Node] = []

    def place(self, node: Node) -> None:
        """Enter a node under its handle, and its edge under the first digest on it."""
        self.handles[self.digests[node.start + two_fattest(node.low, node.high) - 1]] = node
        self.branches[self.digests[node.start + node.low]] = node

    def exit_node(self, start: int, length: int, root: Node) -> tuple[Node, int]:
        """The node on whose edge, or at whose end, a stretch leaves the trie, and the depth there."""
        node, low, high = root, 0, length
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(self.digests[start + depth - 1])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.high
        common = self.agreement(node, start, length)
        if common == node.high < length and (branch := self.branches.get(self.digests[start + common])):
            return branch, self.agreement(branch, start, length)
        return node, common

    def agreement(self, node: Node, start: int, length: int) -> int:
        """How deep a stretch that reaches a node's edge agrees with it."""
        low, high = node.low, min(node.high, length)
        while low < high:
            middle = (low + high + 1) // 2
            if self.digests[node.start + middle - 1] == self.digests[start + middle - 1]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, origin, start: int, length: int, conversation: int) -> None:
        """Add a stretch that follows on the digest ``origin``."""
        if origin not in self.roots:
            self.roots[origin] = Node(start, 0, 0, None)
        node, common = self.exit_node(start, length, self.roots[origin])
        if common < node.high:
            upper = Node(node.start, node.low, common, node.parent)
            node.low, node.parent = common, upper
            self.nodes.append(upper)
            self.place(upper)
            self.place(node)
            node = upper
        if common < length:
            node = Node(start, common, length, node)
            self.nodes.append(node)
            self.place(node)
        node.members += 1
        node.first = conversation if node.first is None else min(node.first, conversation)

    def expand(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A place among the digests for each distinct one, how many stretches reach it, and the
        smallest conversation among them."""
        nodes = sorted(self.nodes, key=lambda node: -node.high)
        for node in nodes:  # from the deepest one up
            above = node.parent
            above.members += node.members
            above.first = node.first if above.first is None else min(above.first, node.first)
        depths = [node.high - node.low for node in nodes]
        places = [np.arange(node.start + node.low, node.start + node.high) for node in nodes]
        return (np.concatenate([np.empty(0, np.int64), *places]),
                *(np.repeat(np.array([getattr(node, name) for node in nodes], np.int64), depths) for name in ("members", "first")))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """Insert all stretches of ``paths`` into tries, batch by batch, and return the nodes of each."""
    columns = ["conv_id", "stretch", "depth", *KEY, *PARENT, "bytes"]
    names = ["depth", *KEY, *PARENT, "bytes", "n_convs", "first_id"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def nodes_of(table: pa.Table) -> pa.RecordBatch:
        values = {c: table[c].to_numpy() for c in columns}
        digests = list(zip(*(values[c].tolist() for c in KEY)))
        new = (np.diff(values["conv_id"]) != 0) | (np.diff(values["stretch"]) != 0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(digests)]]).tolist()
        trie = ZFastTrie(digests)
        for start, end in zip(starts, starts[1:]):
            trie.insert(tuple(int(values[c][start]) for c in PARENT), start, end - start, int(values["conv_id"][start]))
        places, members, first = trie.expand()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*(values[c][places] for c in names[:6]), members, first)], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH_TURNS:
                table = pa.Table.from_batches(held)
                # The last stretch may go on in the next batch.
                last = np.stack([table[c].to_numpy() for c in ("conv_id", "stretch")])
                whole = int((last != last[:, -1:]).any(axis=0).sum())
                if whole:
                    yield nodes_of(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield nodes_of(pa.Table.from_batches(held))

    stretches = paths.select(columns).repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "depth")
    return stretches.mapInArrow(build, ", ".join(f"{name} long" for name in names))


def running(df: DataFrame, totals: dict[str, tuple], backwards: bool = False) -> DataFrame:
    """Replace columns by their running totals along the depths of each conversation. ``totals`` has an
    aggregate for each column, and how to put two of its results together.

    Totals run within stretches, and over the totals of stretches, so that the turns of a conversation
    that holds a large part of all rows can go to many tasks.
    """
    turn = -1 if backwards else 1
    own = Window.partitionBy("conv_id", "stretch").orderBy(F.col("depth") * turn).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy(F.col("stretch") * turn).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("stretch", F.floor(F.col("depth") / STRETCH_TURNS))
    sums = df.groupBy("conv_id", "stretch").agg(*[total(c).alias(c) for c, (total, _) in totals.items()])
    earlier = sums.select("conv_id", "stretch", *[F.coalesce(total(c).over(before), F.lit(0)).alias(f"earlier_{c}")
                                                  for c, (total, _) in totals.items()])
    within = df.withColumns({c: total(c).over(own) for c, (total, _) in totals.items()})
    return within.join(earlier, ["conv_id", "stretch"]).withColumns(
        {c: both(F.col(c), F.col(f"earlier_{c}")) for c, (_, both) in totals.items()}).drop(*[f"earlier_{c}" for c in totals])


def numbered_turns(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Turns as ``conv_id``, ``depth``, ``role`` and ``text``, with depths from 1 in the order of their turn
    numbers (null first, then by role and text). A null role or text becomes empty; rows without a
    conversation are left out. Repeated rows are turns of their own."""
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                     *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    placed = with_row_index(rows.where("conv_id is not null").select(F.struct("conv_id", "turn", "role", "text").alias("row")), "row", "place")
    placed = saved(placed.select("row.*", "place"))
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"))
    return placed.join(starts, "conv_id").select("conv_id", (F.col("place") - F.col("start") + 1).alias("depth"), "role", "text")


def digested(turns: DataFrame) -> DataFrame:
    """Each turn with a digest of all turns up to it, and the digest of those before it."""
    hashes = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), *[
        F.xxhash64(F.lit(name), "depth", "role", "text").alias(name) for name in KEY])
    xor = (F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    own = hashes.withColumns({f"own_{c}": F.col(c) for c in KEY})
    return running(own, {c: xor for c in KEY}).withColumns(
        {p: F.col(c).bitwiseXOR(F.col(f"own_{c}")) for p, c in zip(PARENT, KEY)}).drop(*[f"own_{c}" for c in KEY])


def end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end: the SHA-256 of their ids in ascending order, joined by
    commas. Ids are joined piece by piece, and the pieces hashed one after the other."""
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("end")).select("conv_id", "end.*")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy(*KEY, F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(ids.alias("ids"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
                if (a, b) == current:
                    state.update(b"," + text.encode())
                else:
                    done += [(*current, state.hexdigest())] if current else []
                    current, state = (a, b), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], schema.types[i]) for i in range(3)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, state.hexdigest())], schema=schema)

    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the one without turns on.

    ``turns`` has ``conv_id``, ``depth`` from 1 without gaps, ``role`` and ``text``, and a row of depth 0
    with an empty role and text for every conversation, so that those without turns count as well. A
    node's ``conv_id`` is the smallest one that begins with its turns; ``parent_conv_id`` is that of the
    node one turn shorter. ``n_convs`` conversations begin with its turns. ``n_children`` nodes are one
    turn longer. ``n_leaves`` nodes below it or itself have no children. ``saved_tokens`` is the number of
    bytes that needn't be read again where conversations share turns, from this node's last turn on.
    ``ends_sha256`` tells which conversations end here. No turns at all give no rows.
    """
    paths = saved(digested(turns))
    merged = trie_nodes(paths).groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in ("depth", *PARENT, "bytes")], F.min("first_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = saved(merged)
    children = nodes.groupBy(*[F.col(p).alias(c) for p, c in zip(PARENT, KEY)]).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, KEY, "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}))

    # The nodes that a conversation names lie one below the other, down to its end. Those above them get
    # the totals of all that they name.
    plus = (F.sum, lambda x, y: x + y)
    sums = ["n_leaves", "saved_tokens"]
    named = running(nodes, {c: plus for c in sums}, backwards=True)
    totals = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), *[F.sum(c).alias(f"more_{c}") for c in sums])
    below = paths.join(totals, "conv_id").where("depth < top").groupBy(*KEY).agg(*[F.sum(f"more_{c}").alias(f"more_{c}") for c in sums])
    parents = nodes.select(*[F.col(c).alias(p) for p, c in zip(PARENT, KEY)], F.col("conv_id").alias("parent_conv_id"))
    whole = named.join(below, KEY, "left").join(end_digests(paths), KEY, "left").join(parents, PARENT, "left")

    def total(c: str) -> Column:
        return (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)

    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *map(total, sums),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

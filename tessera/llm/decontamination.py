"""Finding benchmark passages in training texts with an FM-index over each shard of texts.

A shard is the batch of texts that a task holds. Its words become numbers from the benchmark's
vocabulary, and runs of known words too short to hold any window are left out, since no window can
occur there. What remains is indexed: suffixes are sorted, the Burrows-Wheeler transform goes into
a wavelet matrix, and all windows are searched backwards together through its ranks. Occurrences
are located by walking to the nearest sampled suffix position, and their words merge into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.sources.tables import read_table

WINDOW_WORDS = 10
# Text of benchmark items that one pass searches for. Its windows take about 25 MB in each worker
# for ordinary text, and 150 MB if hardly a word repeats.
BLOCK_BYTES = 8 << 20
SEARCHED_WINDOWS = 1 << 17
SAMPLE_RATE = 8

# Bytes that make up words: digits, letters, and all of any character outside ASCII.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows:
    """The distinct windows of a block of items and the items of each, all as places in arrays.

    ``words`` holds the numbered words of all items. A window is a place in it and a length, and
    the items of window ``w`` are ``owners[bounds[w]:bounds[w + 1]]``.
    """

    def __init__(self, items: list[tuple[int, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        coded = [np.zeros(0, np.int32)]
        for _, text in items:
            words = words_of(text)
            coded.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words), np.int32, len(words)))
        self.words = np.concatenate(coded)
        lengths = np.array([len(c) for c in coded[1:]], np.int64)
        counts = np.where(lengths > 0, np.maximum(1, lengths - size + 1), 0)
        owner = np.repeat(np.arange(len(items)), counts)
        start = np.arange(counts.sum()) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts)
        length = np.minimum(lengths, size)[owner]
        # Windows get equal numbers if they agree in length and in one word after the other.
        number = length
        for place in range(size):
            word = np.where(place < length, self.words[np.minimum(start + place, len(self.words) - 1)], 0)
            number = np.unique(number * (len(self.vocabulary) + 1) + word, return_inverse=True)[1]
        _, first = np.unique(number, return_index=True)
        self.start, self.length = start[first].astype(np.int32), length[first].astype(np.int32)
        pairs = np.unique(number * max(1, len(items)) + owner)
        self.bounds = np.searchsorted(pairs, np.arange(len(first) + 1) * max(1, len(items))).astype(np.int32)
        self.owners = np.array([item for item, _ in items], np.int64)[pairs % max(1, len(items))]
        self.shortest = int(self.length.min(initial=size))

    def groups(self) -> Iterator[tuple[np.ndarray, int]]:
        """Windows of one length that are searched for together, and that length."""
        for length in np.unique(self.length).tolist():
            same = np.flatnonzero(self.length == length)
            for begin in range(0, len(same), SEARCHED_WINDOWS):
                yield same[begin:begin + SEARCHED_WINDOWS], length


class FMIndex:
    """A full-text index over numbers in which 0 ends a run; no search passes such an end."""

    def __init__(self, text: np.ndarray):
        n, ends = len(text), text == 0
        self.n_ends = int(ends.sum())
        # Each end is a symbol of its own, smaller than any word, so that suffixes differ by their runs.
        rank = np.where(ends, np.cumsum(ends) - 1, text + self.n_ends - 1)
        width = 1
        while True:
            following = np.zeros(n, dtype=np.int64)
            following[:-width] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            changes = np.concatenate([[0], np.diff(key[order]) != 0]).cumsum()
            rank = np.empty(n, dtype=np.int64)
            rank[order] = changes
            width *= 2
            if changes[-1] == n - 1 or width >= n:
                break
        transform = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.transform = transform
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (transform >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            transform = np.concatenate([transform[ones == 0], transform[ones == 1]])
        # Run starts are sampled too, so that no walk has to pass the end of the run before.
        sampled = (order % SAMPLE_RATE == 0) | ends[order - 1]
        self.position = np.where(sampled, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each row of the transform."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            high = ((symbol >> bit) & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            row = np.where(high, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, words: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the windows of one length that start at places of ``words``: which of
        them, and positions in the text."""
        found = np.arange(len(start))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.transform))
        for place in reversed(range(length)):
            symbol = words[start[found] + place]
            known = symbol < len(self.first) - 1
            found, low, high, symbol = (x[known] for x in (found, low, high, symbol))
            low, high = (self.first[symbol] + self.rank(symbol, x) for x in (low, high))
            found, low, high = (x[low < high] for x in (found, low, high))
        counts = high - low
        window = np.repeat(found, counts)
        row = np.arange(len(window)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        steps, walking = np.zeros(len(row), np.int64), np.arange(len(row))
        while len(walking := walking[self.position[row[walking]] < 0]):
            symbol = self.transform[row[walking]]
            row[walking] = self.first[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
        return window, self.position[row] + steps


def search_shard(texts: list[str | None], windows: Windows) -> list[tuple[int, list[dict], list[int]]]:
    """For each text its number of words, merged spans of hit words, and the items found."""
    coded, sizes = [np.zeros(1, np.int64)], []
    for text in texts:
        words = words_of(text)
        coded += [np.fromiter(map(windows.vocabulary.get, words, repeat(0)), np.int64, len(words)), coded[0]]
        sizes.append(len(words))
    out: list[tuple[int, list[dict], list[int]]] = [(n, [], []) for n in sizes]
    stream = np.concatenate(coded)
    starts = np.cumsum([1] + [n + 1 for n in sizes])
    edges = np.flatnonzero(np.diff((stream > 0).astype(np.int8)))
    run_start, run_end = edges[::2] + 1, edges[1::2] + 1
    long = run_end - run_start >= max(1, windows.shortest)
    if not len(windows.start) or not long.any():
        return out
    # Each run keeps the unknown word or text border after it as its end.
    lengths = (run_end - run_start + 1)[long]
    places = np.arange(lengths.sum()) + np.repeat(run_start[long] - np.cumsum(lengths) + lengths, lengths)
    index = FMIndex(stream[places])
    change = np.zeros(len(places) + 1, np.int64)
    items: dict[int, set[int]] = defaultdict(set)
    for chosen, length in windows.groups():
        window, position = index.search(windows.words, windows.start[chosen], length)
        np.add.at(change, position, 1)
        np.add.at(change, position + length, -1)
        doc = np.searchsorted(starts, places[position], "right") - 1
        for d, w in np.unique(np.stack([doc, chosen[window]], axis=1), axis=0).tolist():
            items[d].update(windows.owners[windows.bounds[w]:windows.bounds[w + 1]].tolist())
    hit = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)))
    first, last = places[hit[::2]], places[hit[1::2] - 1]
    for d, a, b in zip((np.searchsorted(starts, first, "right") - 1).tolist(), first.tolist(), last.tolist()):
        out[d][1].append({"start": a - int(starts[d]), "end": b + 1 - int(starts[d])})
    for d, found in items.items():
        out[d][2].extend(sorted(found))
    return out


def find_passages(df: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", keep: list[str] | None = None, size: int = WINDOW_WORDS) -> DataFrame:
    """Append ``n_words``, ``spans`` (word positions covered by benchmark windows, end exclusive)
    and ``items`` (ids of the items found) to the columns ``keep``.

    A window is ``size`` consecutive words of an item, or all words of a shorter item. Items are
    searched for in blocks of bounded size, one pass over the texts for each; spans of different
    blocks may overlap. Null and empty texts have no words; items without words or without an id
    are never found. Rows are handled one by one, and repeated items are all reported. Input
    columns with the names of new ones are replaced.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("item_text")).dropna().distinct()
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("n_words", "spans", "items")]
    out, found = df, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks)) == block).collect()
        shared = df.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in rows], size))
        fields = T.StructType([T.StructField("n_words", T.LongType()),
                               T.StructField(f"spans of block {block}", T.ArrayType(SPAN)),
                               T.StructField(f"items of block {block}", T.ArrayType(T.LongType()))])

        def factory(shared=shared, fields=fields):
            types = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.int64())]

            def compute(texts: list) -> list[pa.Array]:
                columns = zip(*search_shard(texts, shared.value)) if texts else ([], [], [])
                return [pa.array(c, t) for c, t in zip(columns, types)]

            return compute

        last = block == blocks - 1
        carried = kept + found + ([] if last or text_col in kept else [text_col])
        out = append_columns(out, text_col, factory, fields, carried)
        found += fields.fieldNames()[1:]
    return out.select(*[F.col(f"`{c}`") for c in kept], "n_words",
                      F.array_sort(F.concat(*[F.col(f"`{c}`") for c in found[::2]])).alias("spans"),
                      F.array_distinct(F.concat(*[F.col(f"`{c}`") for c in found[1::2]])).alias("items"))


def covered_words(spans: str) -> Column:
    """Number of words in sorted spans, those in several spans counted once."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("words"),
        F.greatest(a["end"], s["end"]).alias("end")))["words"].cast("long")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items whose windows occur."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_passages(docs, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))

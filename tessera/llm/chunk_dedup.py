"""Finding passages that several texts share, by content-defined chunks.

A gear hash rolls over the bytes of each text; where it takes certain values at a blank, the text is
cut. Long stretches without blanks are cut between any two characters in the same way. Cuts depend on
nearby bytes alone, so a passage is cut alike wherever it stands, and text inserted before it shifts
nothing. Each chunk is taken together with as many after it as make up the shortest passage. Such runs
with equal digests are repeats, and those that overlap make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.llm.batches import slices
from tessera.sources.tables import read_table

# Repeated words in a row that make a passage. Up to a chunk is lost at each end of one, so this
# surely finds passages from about twice that length.
MIN_WORDS = 20
WINDOW_BYTES = 16
# A cut at one in 8 blanks on average; where none came for LONG_BYTES, at one in 2.
STRONG_BITS, WEAK_BITS = 3, 1
LONG_BYTES = 64
# In stretches without a blank that are longer than LONG_BYTES, a cut at one in 16 characters.
INNER_BITS = 4
# Text without blanks has a word for so many bytes: two Chinese characters, or six Latin letters.
WORD_BYTES = 6

GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)

# First two UTF-8 bytes of characters in scripts that put no blanks between words: Thai and Lao,
# Burmese, Khmer, kana and Chinese characters, and the rarer Chinese ones of four bytes.
UNSPACED = np.zeros(1 << 16, bool)
for first, last in [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)]:
    UNSPACED[first:last + 1] = True


def unbroken(data: np.ndarray) -> np.ndarray | None:
    """Which bytes of a text are in a stretch of over LONG_BYTES without a blank; None if none are."""
    blank = (data == 32) | (data == 10)
    lengths = np.diff(np.flatnonzero(blank), prepend=-1, append=len(data))
    # Each length takes in the blank after its stretch, or the text's end.
    long = lengths > LONG_BYTES + 1
    return np.repeat(long, lengths)[:len(data)] & ~blank if long.any() else None


def word_counts(data: np.ndarray, long: np.ndarray | None, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each chunk: those between blanks, and by length where words have no blanks between
    them. A chunk with any letter has at least one."""
    letters = data > 32
    begins = np.diff(letters.astype(np.int8), prepend=0) == 1
    dense = np.zeros(len(data), bool) if long is None else long.copy()
    if data.max() >= 0xE0:
        dense[:-1] |= UNSPACED[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for _ in range(3):  # the other bytes of a character
            dense[1:] |= dense[:-1] & ((data[1:] & 0xC0) == 0x80)
    if not dense.any():
        words = np.concatenate([[0], np.cumsum(begins)])
        return words[ends] - words[starts]
    words, length, marks = (np.concatenate([[0], np.cumsum(x)]) for x in (begins & ~dense, dense, letters))
    return np.maximum(words[ends] - words[starts] + length[ends] // WORD_BYTES - length[starts] // WORD_BYTES, marks[ends] > marks[starts])


def cut_points(data: np.ndarray, long: np.ndarray | None) -> np.ndarray:
    """Where the chunks of a text (its bytes) end, given which bytes are in unbroken stretches."""
    gear = GEAR[data]
    width = 1
    while width < WINDOW_BYTES:  # the hash of the last 2, 4, 8, 16 bytes
        gear[width:] += gear[:-width] << np.uint32(width)
        width *= 2
    # The bits just below the window's width have taken in all of its bytes.
    top = lambda bits: gear >> np.uint32(WINDOW_BYTES - bits) & np.uint32((1 << bits) - 1)
    value = top(STRONG_BITS)
    blank = np.flatnonzero((data == 32) | (data == 10))
    value = value[blank]
    strong = blank[value == 0]
    weak = blank[(value != 0) & (value >> np.uint32(STRONG_BITS - WEAK_BITS) == 0)]
    before = np.searchsorted(strong, weak) - 1
    lone = weak - np.where(before < 0, -LONG_BYTES, strong[before]) >= LONG_BYTES if len(strong) else np.ones(len(weak), bool)
    ends = np.union1d(strong, weak[lone]) + 1
    if long is not None:
        hit = top(INNER_BITS) == 0
        # Not within a run of hits, as a repeated character would be cut at every place.
        inner = long[1:-1] & long[2:] & hit[1:-1] & ~hit[:-2] & ((data[2:] & 0xC0) != 0x80)
        ends = np.union1d(ends, np.flatnonzero(inner) + 2)
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def run_rows(ids: list, texts: list[str | None], min_words: int) -> list[np.ndarray]:
    """Columns of the runs of chunks of some texts: digest, document, first and last character, and the
    numbers of words before the run and up to its end. A run ends with the first chunk that brings it to
    ``min_words``, or at the end of the text."""
    out = [np.zeros((6, 0), np.int64)]
    for id_, text in zip(ids, texts):
        if text and id_ is not None:
            data = text.encode("utf-8", "surrogatepass")
            array = np.frombuffer(data, np.uint8)
            long = unbroken(array)
            cuts = np.concatenate([[0], cut_points(array, long)])
            words = np.concatenate([[0], np.cumsum(word_counts(array, long, cuts[:-1], cuts[1:]))])
            last = np.searchsorted(words, words[:-1] + min_words)
            first = np.flatnonzero(last < len(cuts))
            last = last[first]
            if len(last) and last[-1] < len(cuts) - 1:  # the end of the text belongs to the last run, made longer
                first, last = np.append(first, first[-1]), np.append(last, len(cuts) - 1)
            digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(cuts[first].tolist(), cuts[last].tolist())), np.uint64, len(first))
            chars = np.concatenate([[0], np.cumsum((array & 0xC0) != 0x80)])
            out.append(np.stack([digests.view(np.int64), np.full(len(first), id_), chars[cuts[first]], chars[cuts[last]], words[first], words[last]]))
    return list(np.concatenate(out, axis=1))


RUNS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("before", pa.int32()),
                  ("words", pa.int32()), ("repeated", pa.bool_()), ("later", pa.bool_())])
RUN_TYPES = "key long, doc_id long, start int, end int, before int, words int, repeated boolean, later boolean"


def cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Runs of a batch of texts. Of equal ones only the first goes by its digest; the later ones are
    known to be repeats and go by a key of their own, so that a common passage fills no task."""
    for whole in batches:
        for batch in slices(whole):
            rows = run_rows(*(c.to_pylist() for c in batch.columns), min_words)
            digest, doc, start = rows[:3]
            order = np.lexsort((start, doc, digest))
            digest, *rest = (x[order] for x in rows)
            later = np.concatenate([[False], digest[1:] == digest[:-1]])[:len(digest)]
            repeated = later | np.append(later[1:], False)[:len(digest)]
            key = np.where(later, digest + np.arange(len(digest)) * 0x9E3779B97F4A7C1, digest)
            yield pa.RecordBatch.from_arrays([pa.array(x).cast(t) for x, t in zip((key, *rest, repeated, later), RUNS.types)], schema=RUNS)


def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by key, those that are repeats. The first of a digest comes first."""
    # Whether the held row equals the one before it; its own ``later`` stays as it came, since the
    # next row is compared by that.
    held, met = None, False
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        if not table.num_rows:
            continue
        key, later = table["key"].to_numpy(), table["later"].to_numpy()
        same = np.concatenate([[met], (key[1:] == key[:-1]) & ~later[1:] & ~later[:-1]])
        repeated = table["repeated"].to_numpy() | same | np.append(same[1:], False)
        last = table.num_rows - 1
        table = table.set_column(6, "repeated", pa.array(repeated))
        done = table.set_column(7, "later", pa.array(later | same)).slice(0, last)
        yield from done.filter(done["repeated"]).to_batches()
        held, met = table.slice(last).combine_chunks().to_batches()[0], bool(same[-1])
    if held is not None:
        held = held.set_column(7, "later", pa.array([met or held["later"][0].as_py()]))
        yield held.filter(held["repeated"])


def shared_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage each of whose words lies in a stretch of at least ``min_words`` words that stands
    elsewhere too, as it is: ``doc_id``, ``start`` and ``end`` (characters, end exclusive), ``n_words``, and
    ``n_later``, the words in stretches that occur in a document of a smaller id or earlier in this one.
    Removing passages that are all later leaves one copy of each. Where a script or a long string has no
    blanks between words, six bytes count as one.

    Texts without such a passage have no row; nor have null and empty texts, and rows without an id. A
    repeated row counts as another copy of its text. Rows that share an id but not their text are read as
    one document, whose passages may cover each other. Other columns are not read.
    """
    texts = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = texts.mapInArrow(lambda batches: cut(batches, min_words), RUN_TYPES)
    runs = runs.repartition("key").sortWithinPartitions("key", "later", "doc_id", "start")
    repeats = runs.mapInArrow(match, RUN_TYPES).groupBy("doc_id", "start", "end", "before", "words").agg(F.min("later").alias("later"))
    order = Window.partitionBy("doc_id").orderBy("start", "end", "before", "words")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # Runs overlap, so each one adds only the words after those that came before.
    added = lambda words: F.greatest(F.lit(0), F.col("words") - F.greatest("before", F.coalesce(F.max(words).over(earlier), F.lit(0))))
    placed = repeats.withColumns({
        "begins": (F.col("start") > F.coalesce(F.max("end").over(earlier), F.lit(-1))).cast("int"),
        "more": added(F.col("words")), "more_later": F.when(F.col("later"), added(F.when(F.col("later"), F.col("words")))).otherwise(0)})
    return placed.withColumn("passage", F.sum("begins").over(order)).groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("more").alias("n_words"),
        F.sum("more_later").alias("n_later")).drop("passage")


def document_shared_passages(spark, folder: str) -> DataFrame:
    """Passages that documents share with other documents or repeat themselves."""
    return shared_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))

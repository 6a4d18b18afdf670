"""Encoding texts to SentencePiece ids and decoding ids to text, by a table of distinct words.

Running text repeats its words, so each task segments a distinct marked word once and joins the
ids back by position. The table is local to a task: a table for the whole corpus would have
to shuffle every word position, which is far more data than the texts themselves.
"""

from __future__ import annotations

import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.llm.pieces import check_splits_at_markers, default_model_path, marked_words, read_model, word_processor
from tessera.sources.tables import read_table

# Distinct words that a task keeps before it starts its table anew (about 80 MB).
TABLE_WORDS = 250_000

ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])


class WordTable:
    """Ids and decoded text of distinct marked words."""

    def __init__(self, model: bytes):
        self.processor = word_processor(model)
        self.end = np.array([self.processor.eos_id()], dtype=np.int32).tobytes()
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.ids)
        if new and len(self.ids) > TABLE_WORDS:
            self.ids.clear()
            self.texts.clear()
            new = words
        new = list(new)
        if new:
            encoded = self.processor.encode(new, num_threads=1)
            self.ids.update(zip(new, (array.array("i", x).tobytes() for x in encoded)))
            self.texts.update(zip(new, self.processor.decode(encoded, num_threads=1)))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """For each text its ids with the end id, as bytes, and the text that they decode to."""
        words = [marked_words(t or "") for t in texts]
        self.learn(set().union(*words))
        return [(b"".join(map(self.ids.__getitem__, w)) + self.end, "".join(map(self.texts.__getitem__, w))[1:])
                for w in words]


def encode_texts(df: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``ids`` (the model's ids and its end id) and ``decoded`` (the text that the ids
    decode to) to the columns ``keep``.

    A null text counts as empty and gives the end id alone. Rows are handled one by one, so
    repeated rows and keys, nulls in other columns and an empty table need no special care;
    input columns named ``ids`` or ``decoded`` are replaced.
    """
    check_splits_at_markers(model)

    def factory():
        table = WordTable(model)

        def compute(texts: list) -> list[pa.Array]:
            encoded = table.encode(texts)
            ids = np.frombuffer(b"".join(x for x, _ in encoded), dtype=np.int32)
            ends = np.cumsum([0] + [len(x) // 4 for x, _ in encoded], dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            return [lists, pa.array([x for _, x in encoded], pa.string())]

        return compute

    return append_columns(df, text_col, factory, ENCODED, keep)


def encoded_documents(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Per document: the number of ids, a digest of the ids and a digest of the decoded text."""
    model = read_model(model_path or default_model_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return encode_texts(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

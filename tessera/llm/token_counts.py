"""Counting tokens with a deterministic transducer compiled from a SentencePiece BPE model.

A row of pieces is what byte-pair merging gives exactly if each pair of neighbours, merged on its
own, stays as it is. So the last piece of every prefix follows from the last pieces of the few
shorter prefixes from which a piece can still reach further. These make up a state; reading a
character leads to the next state and emits the change in the number of tokens. States are
compiled when a text first needs them.

Texts are cut into chunks at word markers. Every piece ends there, so a chunk's map from entry
state to exit state and count is constant, and composing the maps of all chunks in a prefix scan
comes down to running sums. Very long words are cut further; their maps depend on the entry state.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.llm.pieces import (
    MARKER, check_splits_at_markers, default_model_path, marked_words, parse, read_model, word_processor,
)
from tessera.sources.tables import read_table

# States and word counts that a worker keeps before it starts anew (about 200 and 60 MB).
MAX_STATES = 250_000
MAX_WORDS = 500_000
CHUNK_CHARS = 64

COUNTED = T.StructType([T.StructField("n_tokens", T.LongType())])


class Transducer:
    """Token counts as the output of a state machine over characters.

    A state holds one entry for each earlier position from which a piece can still grow: the node
    of the piece trie that the characters since then lead to, the last piece before that position,
    and the token count there relative to the current one.
    """

    def __init__(self, model: bytes):
        self.processor = word_processor(model)
        proto = parse(model)
        normal = [(i, p.piece) for i, p in enumerate(proto.pieces) if p.type == p.NORMAL]
        alone = self.processor.encode([x.replace(MARKER, " ") for _, x in normal], num_threads=1)
        self.piece = dict(normal)
        self.children: list[dict[str, int]] = [{}]
        self.token: list[int] = [-1]
        for (i, text), ids in zip(normal, alone):
            node = 0
            for char in text:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][char]
            if ids == [i]:  # merging reaches this piece
                self.token[node] = i
        self.stable: dict[tuple[int, int], bool] = {}
        self.counts: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        self.entries: list[tuple] = [((0, -1, 0),)]
        self.numbers = {self.entries[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are when merged on their own."""
        if left < 0:
            return True
        key = (left, right)
        if key not in self.stable:
            text = (self.piece[left] + self.piece[right]).replace(MARKER, " ")
            self.stable[key] = self.processor.encode(text) == [left, right]
        return self.stable[key]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition from a state on a character: next state and tokens emitted."""
        grown, found, last, emitted = [], False, -1, 0
        for node, before, count in self.entries[state]:
            node = self.children[node].get(char)
            if node is None:
                continue
            # Only one piece can end the row, so the search is over with the first one that stays.
            if not found and self.token[node] >= 0 and self.stays(before, self.token[node]):
                found, last, emitted = True, self.token[node], count + 1
            if self.children[node]:
                grown.append((node, before, count))
        if not found:  # no piece has the character: its bytes become tokens, and no merge passes them
            grown, emitted = [], len(char.encode("utf-8", "surrogatepass"))
        entries = (*[(node, before, count - emitted) for node, before, count in grown], (0, last, 0))
        if entries not in self.numbers:
            self.numbers[entries] = len(self.entries)
            self.entries.append(entries)
            self.steps.append({})
        step = self.steps[state][char] = (self.numbers[entries], emitted)
        return step

    def chunk_map(self, state: int, chunk: str) -> tuple[int, int]:
        """Exit state and number of tokens of a chunk that is entered in a state."""
        steps, total = self.steps, 0
        for char in chunk:
            step = steps[state].get(char) or self.compile(state, char)
            state = step[0]
            total += step[1]
        return state, total

    def count_word(self, word: str) -> int:
        """Tokens of one marked word; maps of its chunks are composed from left to right."""
        word = word.replace(" ", MARKER)
        state = total = 0
        for start in range(0, len(word), CHUNK_CHARS):
            state, emitted = self.chunk_map(state, word[start:start + CHUNK_CHARS])
            total += emitted
        return total

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text: the running sum over all words, read at the texts' ends."""
        words = [marked_words(t or "") for t in texts]
        distinct = set().union(*words)
        if len(self.counts) > MAX_WORDS:
            self.counts.clear()
        # In order, words that begin alike follow each other, and their states are still in the processor's cache.
        for word in sorted(distinct.difference(self.counts)):
            if len(self.entries) > MAX_STATES:
                self.reset()
            self.counts[word] = self.count_word(word)
        emitted = [np.fromiter(map(self.counts.__getitem__, w), np.int64, len(w)) for w in words]
        scan = np.concatenate([[0], *emitted]).cumsum()
        return np.diff(scan[np.cumsum([0] + [len(w) for w in words])])


@lru_cache(maxsize=1)
def transducer(model: bytes) -> Transducer:
    """The transducer of this Python worker, kept from task to task."""
    return Transducer(model)


def count_tokens(df: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_tokens``, the number of tokens of the whole text, to the columns ``keep``.

    No begin, end or other added token is counted; null and empty texts have none. Rows are
    handled one by one, so repeated rows and keys, nulls in other columns and an empty table
    need no special care; an input column named ``n_tokens`` is replaced.
    """
    check_splits_at_markers(model)

    def factory():
        machine = transducer(model)
        return lambda texts: [pa.array(machine.count(texts), pa.int64())]

    return append_columns(df, text_col, factory, COUNTED, keep)


def document_token_counts(spark, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than ``limit``."""
    model = read_model(model_path or default_model_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized, model, keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > limit)

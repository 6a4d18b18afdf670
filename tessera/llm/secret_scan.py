"""Finding secrets in texts: known forms by pattern, and unknown random strings by their letters.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained on
labelled strings from the documents themselves: the values that known forms give away, and the
words around them. A long string that is far likelier under the first model is a secret too. How far is
measured on labelled strings that the models didn't see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.llm.spans import counted, listed
from tessera.session import saved
from tessera.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# A run of the class is matched whole, so the least length can stand in the pattern.
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
# Order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
LONG_STRING = re.compile("[A-Za-z0-9+/_=-]{20,}")
# Words and names, and paths and compounds made up of them.
IDENTIFIER = re.compile("[A-Za-z0-9+/_=-]{3,}")
# What joins words to paths and compounds, whether or not the training documents have any.
JOINTS = b"/_-"

# Documents that the two models are trained on, in expectation.
TRAINING_DOCS = 10_000
# One in so many of them is kept from the models, to set the threshold with.
HELD_OUT = 4
# Least log-likelihood ratio of a string that counts as random (odds of about 20,000 to 1), and the share
# of ordinary strings that may reach it.
RANDOM_RATIO = 10.0
MISTAKEN_SHARE = 0.001
# Separators repeat one character. Each pair of equal characters is taken to be seen so often in ordinary strings.
REPEATS = 1000

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])
FOUND = T.StructType([T.StructField("secrets", T.ArrayType(SPAN))])


def known_forms(text: str) -> list[tuple[str, int, int, str]]:
    """Secrets of known form: kind, start, end and the secret value."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]


class MarkovRatio:
    """Log-likelihood ratio of random strings to ordinary identifiers, by pairs of characters."""

    def __init__(self, counts: dict[tuple[bool, int, int], int]):
        self.threshold = RANDOM_RATIO
        table = np.ones((2, 128, 128))
        table[0] += np.eye(128) * REPEATS
        for (is_random, a, b), n in counts.items():
            table[int(is_random), a, b] += n
        logs = np.log(table / table.sum(axis=2, keepdims=True))
        self.ratio = logs[1] - logs[0]

    def __call__(self, text: str) -> float:
        chars = pair_codes(text)
        return float(self.ratio[chars[:-1], chars[1:]].sum())


def pair_codes(text: str) -> np.ndarray:
    """The characters of an ASCII string after a start mark."""
    return np.frombuffer(b"\0" + text.encode("ascii"), dtype=np.uint8)


def labelled_strings(text: str) -> Iterator[tuple[bool, str]]:
    """The distinct secret values of known form in a text, and the other names in it."""
    known = known_forms(text)
    yield from ((True, value) for value in {value for *_, value in known})
    yield from ((False, name) for name in {m[0] for m in apart(IDENTIFIER.finditer(text), known)})


def apart(matches: Iterator[re.Match], known: list[tuple]) -> Iterator[re.Match]:
    """Those matches that overlap no known secret. Both are gone through once, by where they start."""
    spans, place, reached = sorted((start, end) for _, start, end, _ in known), 0, 0
    for m in matches:
        while place < len(spans) and spans[place][0] < m.end():
            reached = max(reached, spans[place][1])
            place += 1
        if reached <= m.start():
            yield m


def learn_ratio(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                training_docs: int = TRAINING_DOCS) -> MarkovRatio:
    """Train the models on about ``training_docs`` documents, chosen by a hash of their id, and set the
    threshold with a part of them that is held out. A string counts as random from where hardly any
    held-out name of its length would."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    share = training_docs / max(1, texts.count())
    chosen = saved(texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select(
        (F.pmod(F.xxhash64("id", F.lit("part")), F.lit(HELD_OUT)) == 0).alias("held_out"), "text"))

    def tally(rows: DataFrame, names: list[str], of: Callable[[bool, str], Iterator[tuple]]) -> list:
        """How often each result of ``of`` comes up among the labelled strings."""
        schema = pa.schema([(name, pa.int64()) for name in [*names, "n"]])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: Counter = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    for label, string in labelled_strings(text):
                        total.update(of(label, string))
            yield pa.RecordBatch.from_pylist([dict(zip([*names, "n"], (*k, n))) for k, n in total.items()], schema)

        counted = rows.select("text").mapInArrow(count, ", ".join(f"{name} long" for name in schema.names))
        return counted.groupBy(*names).agg(F.sum("n")).collect()

    def pairs(label: bool, string: str) -> Iterator[tuple]:
        codes = pair_codes(string).tolist()
        yield from ((int(label), a, b) for a, b in zip(codes, codes[1:]))
        if not label:
            yield from (pair for joint in JOINTS for pair in ((0, codes[-1], joint), (0, joint, codes[1]), (0, 0, joint)))

    ratio = MarkovRatio({(bool(r[0]), r[1], r[2]): r[3] for r in tally(chosen.where("not held_out"), ["random", "a", "b"], pairs)})
    whole = lambda label, string: [] if label or not LONG_STRING.fullmatch(string) else [(int(np.ceil(ratio(string))),)]
    scores = sorted((r[0], r[1]) for r in tally(chosen.where("held_out"), ["score"], whole))
    mistaken = MISTAKEN_SHARE * sum(n for _, n in scores)
    while scores and scores[-1][1] <= mistaken:
        mistaken -= scores.pop()[1]
    if scores:
        ratio.threshold = max(RANDOM_RATIO, float(scores[-1][0]))
    return ratio


def find_secrets(text: str | None, ratio: MarkovRatio) -> list[dict]:
    """All secrets of a text in order of start and kind; random strings are those that overlap no
    secret of known form."""
    text = text or ""
    known = known_forms(text)
    spans = [(start, KINDS.index(kind), end) for kind, start, end, _ in known]
    spans += [(m.start(), KINDS.index("random"), m.end()) for m in apart(LONG_STRING.finditer(text), known) if ratio(m[0]) > ratio.threshold]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]


def scan_secrets(df: DataFrame, ratio: MarkovRatio, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``secrets`` (kind, start and end in characters, end exclusive) to the columns ``keep``.

    Null and empty texts have none. Rows are handled one by one, so repeated rows and keys and an
    empty table need no special care; an input column named ``secrets`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    shared = df.sparkSession.sparkContext.broadcast(ratio)

    def factory():
        return lambda texts: [pa.array([find_secrets(t, shared.value) for t in texts], kind)]

    return append_columns(df, text_col, factory, FOUND, keep)


def document_secrets(spark, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, a digest of their places, and
    the places of all secrets."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = scan_secrets(docs, learn_ratio(docs), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [counted(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), counts[3])

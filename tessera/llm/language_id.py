"""Labelling texts, and spans of mixed texts, with the language they are written in.

Each language has a table of character trigrams and the scripts that it is written in, learned
from labelled documents. A word's script narrows the languages that may explain it; its trigrams
score those. Viterbi's algorithm then finds the best sequence of languages over the words of a
text, where every switch costs a penalty, so that single odd words don't break a span.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import append_columns
from tessera.sources.tables import read_table

# Labelled documents per language that the trigram tables are learned from, in expectation.
TRAINING_DOCS = 3000
SWITCH_PENALTY = 25.0
# Log-probability that a word loses in a language that doesn't use its script.
WRONG_SCRIPT = 50.0
BUCKETS = 1 << 18
UNDETERMINED = "und"

# First code points of Unicode ranges that hold one script, or none (None).
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: None, 0x0B80: "Tamil", 0x0C00: None, 0x0E00: "Thai",
    0x0E80: None, 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: None, 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: None,
    0x3040: "Kana", 0x3100: None, 0x3400: "Han", 0xA000: None, 0xAC00: "Hangul", 0xD7B0: None, 0xF900: "Han",
    0xFB00: None, 0x20000: "Han", 0x2FA20: None,
}
SCRIPTS = sorted({s for s in SCRIPT_STARTS.values() if s})

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("lang", T.StringType())])
LABELLED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("lang_spans", T.ArrayType(SPAN))])


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point whether it is a letter, and the number of its script (-1: none)."""
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    numbers = np.array([SCRIPTS.index(s) if s else -1 for s in SCRIPT_STARTS.values()], dtype=np.int8)
    return is_letter, numbers[np.searchsorted(list(SCRIPT_STARTS), points, "right") - 1]


def read_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of each character of the joined, lower-cased texts, and the words in them:
    starts, ends, scripts, and the text that each belongs to.

    Non-letters count as one blank, so that a word's trigrams show where it begins and ends.
    """
    is_letter, script = letters()
    lower = [t.lower() for t in texts]
    chars = np.frombuffer("".join(f" {t} " for t in lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = is_letter[chars]
    code = np.where(inside, chars, 32).astype(np.uint32)
    gram = np.zeros(len(code), np.uint32)
    gram[1:-1] = code[:-2] * np.uint32(2654435761) ^ code[1:-1] * np.uint32(40503) ^ code[2:] * np.uint32(2246822519)
    gram = (gram ^ (gram >> np.uint32(15))) % np.uint32(BUCKETS)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 2 for t in lower]), start, "right")
    return gram, start, end, script[chars[start]], text


def training_rows(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` labelled texts of each language, chosen by a hash of their id."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    return labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)


class LanguageModel:
    """Trigram scores and scripts of each language."""

    def __init__(self, languages: list[str], counts: dict[tuple[str, str, int], int]):
        self.languages = languages
        grams = np.full((BUCKETS, max(1, len(languages))), 0.5)
        scripts = np.zeros((len(SCRIPTS) + 1, max(1, len(languages))))
        for (lang, kind, key), n in counts.items():
            (grams if kind == "gram" else scripts)[key, languages.index(lang)] += n
        self.grams = np.log(grams / grams.sum(axis=0)).astype(np.float32)
        # The last row stands for letters without a script of their own: any language may have them.
        self.barred = WRONG_SCRIPT * (scripts < 0.01 * scripts.sum(axis=0)).astype(np.float32)
        self.barred[-1] = 0

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """For each text its main language, the share of its letters in spans of that language,
        and the spans: word positions, end exclusive."""
        out: list[tuple[str, float, list[dict]]] = [(UNDETERMINED, 0.0, []) for _ in texts]
        if not self.languages:
            return out
        gram, start, end, script, text = read_words([t or "" for t in texts])
        if not len(start):
            return out
        scores = np.stack([np.add.reduceat(np.append(column[gram], np.float32(0)), np.stack([start, end], 1).ravel())[::2]
                           for column in self.grams.T], axis=1) - self.barred[script]
        size = end - start
        borders = np.searchsorted(text, np.arange(len(texts) + 1))
        for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
            if a < b:
                spans = best_path(scores[a:b].astype(np.float64), SWITCH_PENALTY)
                covered = np.zeros(len(self.languages))
                running = np.concatenate([[0], np.cumsum(size[a:b])])
                for s, e, lang in spans:
                    covered[lang] += running[e] - running[s]
                main = int(covered.argmax())
                out[i] = (self.languages[main], float(covered[main] / running[-1]),
                          [{"start": s, "end": e, "lang": self.languages[lang]} for s, e, lang in spans])
        return out


def best_path(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """The labelling of words (rows) with languages (columns) of the highest total score, less a
    penalty for each switch, as spans (start, end, column)."""
    total = scores.cumsum(axis=0)
    best = int(total[-1].argmax())
    lead = total - total[:, best:best + 1]
    lowest = np.minimum.accumulate(np.minimum(np.vstack([np.zeros(lead.shape[1]), lead[:-1]]), 0), axis=0)
    # No stretch of words gains enough in another language to pay for a switch.
    if (lead - lowest).max() <= penalty / 2:
        return [(0, len(scores), best)]
    columns = range(scores.shape[1])
    value, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(columns, key=value.__getitem__)
        switch = value[top] - penalty
        origin = [c if value[c] >= switch else top for c in columns]
        value = [max(value[c], switch) + row[c] for c in columns]
        came.append(origin)
    label = max(columns, key=value.__getitem__)
    spans, end = [], len(scores)
    for position in range(len(came), 0, -1):
        before = came[position - 1][label]
        if before != label:
            spans.append((position, end, label))
            end, label = position, before
    return [(0, end, label), *reversed(spans)]


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Count trigrams and scripts per language over a bounded sample of labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            lang, texts = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_pylist()
            for name in dict.fromkeys(lang):
                gram, start, end, script, _ = read_words([t for t, x in zip(texts, lang) if x == name])
                inside = np.zeros(len(gram) + 1, np.int64)
                np.add.at(inside, start, 1)
                np.add.at(inside, end, -1)
                for kind, keys in (("gram", gram[inside.cumsum()[:-1] > 0]), ("script", script[script >= 0])):
                    total.update({(name, kind, k): n for k, n in zip(*(x.tolist() for x in np.unique(keys, return_counts=True)))})
        rows = [(*key, n) for key, n in total.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "kind", "key", "n"), r)) for r in rows], schema)

    schema = pa.schema([("lang", pa.string()), ("kind", pa.string()), ("key", pa.int64()), ("n", pa.int64())])
    rows = training_rows(docs, id_col, text_col, lang_col, per_language).select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, kind string, key long, n long")
    counts = {(r[0], r[1], r[2]): r[3] for r in counted.groupBy("lang", "kind", "key").agg(F.sum("n")).collect()}
    return LanguageModel(sorted({k[0] for k in counts}), counts)


def label_languages(df: DataFrame, model: LanguageModel, text_col: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``lang_spans`` to the columns ``keep``.

    The score is the share of a text's letters in spans of the predicted language. Texts that are
    null or have no letter are ``und`` with score 0 and no spans. Rows are handled one by one, so
    repeated rows and keys and an empty table need no special care; ties go to the language that
    sorts first; input columns with the names of new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def factory():
        def compute(texts: list) -> list[pa.Array]:
            columns = zip(*shared.value.label(texts)) if texts else ([], [], [])
            return [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), spans))]

        return compute

    return append_columns(df, text_col, factory, LABELLED, keep)


def document_languages(spark, folder: str) -> DataFrame:
    """Per document: the predicted language and its score. A quarter of the documents, chosen by
    id, is held out: the model never learns from these."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = learn_languages(docs.where(~F.col("held_out")))
    return label_languages(docs, model, keep=["doc_id", "held_out"]).drop("lang_spans")

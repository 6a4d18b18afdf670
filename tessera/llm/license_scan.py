"""Recognising licence texts and notices by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings don't change a licence. Without them,
a text that is a licence has the digest of a known one, so one hash join finds it.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_texts import known_licenses
from tessera.sources.tables import read_table

# Marks may come first, such as those of a comment, but not the sign itself.
COPYRIGHT_LINE = r"(?im)^(?:(?!\(c\)|©)[^\na-z0-9])*+(?:copyright|\(c\)|©)[^\n]*+$"

# Spellings that mean the same in a licence, after lower-casing: what to write instead.
SPELLINGS = {
    "licence": "license", "sublicence": "sublicense", "non commercial": "noncommercial", "noninfringement": "non infringement",
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "favour": "favor", "fulfil": "fulfill", "organisation": "organization", "programme": "program",
    "per cent": "percent", "copyright holder": "copyright owner", "https": "http", "v ": "version ",
}


def canonical(text: Column) -> Column:
    """A text in lower case without copyright lines, punctuation and variant spellings."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    # Words stand between single blanks, so a blank in front of a spelling marks the start of a word.
    text = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}\p{N}]++", " ")
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(" " + other), F.lit(" " + usual))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def telling_words(texts: list[str]) -> list[str]:
    """A few long words of which each of the canonical texts has at least one, in all their spellings. A
    text without any of them, in whatever case, is none of those."""
    single = {usual: other for other, usual in SPELLINGS.items() if " " not in other + usual}
    several = [part for other, usual in SPELLINGS.items() if " " in other + usual for part in usual.split()]
    # Where several words stand for one or the other way round, a word may be missing from the text as written.
    words = [{w for w in text.split() if w.isascii() and not any(part in w for part in several)} for text in texts]
    chosen: list[str] = []
    while words:
        counts = Counter(w for own in words for w in own)
        if not counts:
            return [""]
        best = max(counts, key=lambda w: (len(w) > 6, counts[w], w))
        chosen += [best, *(best.replace(usual, other) for usual, other in single.items() if usual in best)]
        words = [own for own in words if best not in own]
    return chosen


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per licence found: ``doc_id``, ``line`` (0 for the whole text, else the number of the
    line that is a notice), ``license`` and the ``digest`` that both share.

    ``known`` lists identifiers and texts; equal texts under several identifiers all match. Each
    row is looked up by itself, so repeated rows and ids are all reported. Null and empty texts,
    and those without letters or digits, match nothing. Other columns are not read.
    """
    spark = df.sparkSession
    texts = spark.createDataFrame(known_licenses() if known is None else known, "license string, known_text string")
    texts = texts.select("license", canonical(F.col("known_text")).alias("text")).where("text != ''")
    digests = texts.select("license", F.sha2("text", 256).alias("digest")).distinct()
    words = telling_words([r.text for r in texts.select("text").collect()])
    # Nearly all lines are sorted out by this, before they are rewritten.
    may_match = F.col("part").rlike(f"(?i){'|'.join(words)}")
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    lines = F.split("text", "\n")
    parts = docs.select("doc_id", F.posexplode(F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(
        F.array("text"))).alias("line", "part"))
    # The known digests are a fixed list, not data that grows.
    return parts.where(may_match).select("doc_id", "line", digest(F.col("part")).alias("digest")).join(
        F.broadcast(digests), "digest").select("doc_id", "line", "license", "digest")


def document_licenses(spark, folder: str) -> DataFrame:
    """Documents that are a known licence, and the lines of documents that are a licence notice."""
    return find_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))

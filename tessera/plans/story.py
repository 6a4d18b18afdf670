"""Word and character statistics over the story text (``story_lines``).

Lines are taken exactly as read: blank lines, doubled spaces, leading tabs and punctuation
glued to words are all kept. Tokens are split on single spaces only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import title_words
from tessera.operators.ranking import top_k
from tessera.operators.text import char_counts, corpus_size, word_counts
from tessera.sources.tables import read_table

STOP_WORDS = ["", " ", "bir"]  # empty tokens and the Turkish article "bir" ("a", "one")


def _lines(spark: SparkSession, folder: str, columns=("value",)) -> DataFrame:
    return read_table(spark, folder, "story_lines", list(columns))


def story_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token of the story with its count, most frequent first."""
    return word_counts(_lines(spark, folder), "value").orderBy(F.desc("count"), F.asc("word"))


_TOKENS_SQL = "WITH t AS (SELECT unnest(string_split(value, ' ')) AS word FROM story_lines)\n"
STORY_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, COUNT(*) AS count FROM t GROUP BY word ORDER BY count DESC, word ASC"


def story_word_count_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts after lower-casing and dropping empty tokens and 'bir'."""
    counts = word_counts(_lines(spark, folder), "value", lower=True, drop=STOP_WORDS)
    return counts.orderBy(F.desc("count"), F.asc("word"))


def story_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most frequent tokens, ties by word descending, ranked."""
    counts = word_counts(_lines(spark, folder), "value")
    return top_k(counts, [F.desc("count"), F.desc("word")], k).withColumn("rank", F.col("rank").cast("int"))


STORY_TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, word DESC) AS INTEGER) AS rank, word, COUNT(*) AS count
FROM t GROUP BY word ORDER BY count DESC, word DESC LIMIT 20
"""


def story_corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and distinct tokens of the story."""
    return corpus_size(_lines(spark, folder), "value")


STORY_CORPUS_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM story_lines) AS lines,
       (SELECT SUM(len(string_split(value, ' '))) FROM story_lines) AS tokens,
       (SELECT COUNT(DISTINCT w) FROM (SELECT unnest(string_split(value, ' ')) AS w FROM story_lines)) AS distinct_tokens
"""


def story_char_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each upper-cased character of the story."""
    return char_counts(_lines(spark, folder), "value")


def story_line_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Upper, lower and title case, length and trimmed form of every line."""
    lines = _lines(spark, folder, ("line_id", "value"))
    return lines.select(
        "line_id",
        F.upper("value").alias("upper"),
        F.lower("value").alias("lower"),
        title_words("value").alias("title"),
        F.length("value").alias("length"),
        F.trim("value").alias("trimmed"),
    )


SQL_CHECKED_REPORTS = ["story_word_count", "story_top_words", "story_corpus_counts"]
ORDERED = {"story_top_words": True}

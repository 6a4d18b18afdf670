"""Turning raw documents into a tokenised training corpus, stage by stage.

Each stage takes the documents that the one before it kept, as Parquet, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import WINDOW_WORDS, find_passages
from tessera.llm.language_id import UNDETERMINED, label_languages, learn_languages
from tessera.llm.pieces import default_model_path, read_model
from tessera.llm.pii import find_personal_data, masked, train_classifier
from tessera.llm.sentencepiece_codec import encode_texts
from tessera.llm.simhash_dedup import group_near_copies
from tessera.operators.joins import broadcast_if_small
from tessera.session import fresh_dir, saved
from tessera.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without any letter; fill in the
    language of those that have none. If no document has a language to learn from, all with letters
    stay, and their language stays open."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    labelled = label_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id. Ids may be missing or
    repeated, so rows are told apart by their place in the files."""
    last = F.lit((1 << 63) - 1)
    row = F.struct(F.coalesce("doc_id", last).alias("id"), F.xxhash64("_metadata.file_path").alias("file"),
                   F.col("_metadata.row_index").alias("index"))
    placed = docs.select(*COLUMNS, row.alias("row"))
    copies = saved(group_near_copies(placed, "row").where("doc_id != component_id").select(F.col("doc_id").alias("row")))
    return placed.join(broadcast_if_small(copies), "row", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item: as many words in a row as a window has.
    Items shorter than that, such as a single word, are too common to tell. Null and empty texts stay, and
    repeated rows share their fate; without benchmark items all documents stay."""
    found = find_passages(docs, read_table(spark, folder, "benchmark"), keep=COLUMNS)
    return found.where(~F.exists("spans", lambda s: s["end"] - s["start"] >= WINDOW_WORDS)).select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Null texts stay null; each row is masked by itself."""
    found = find_personal_data(docs, train_classifier(docs))
    clean = found.withColumn("text", masked(F.col("text"), F.col("pii")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and whether they decode to the same text. A null text has the
    ids of an empty one."""
    encoded = encode_texts(docs, read_model(default_model_path("piece_bpe_32k.model")))
    return encoded.withColumn("decodes_exactly", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents through all stages; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

"""Stages of the corpus pipeline on small tables with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def documents(spark, folder, rows):
    """Rows of id, text and language, read back from Parquet as the stages get them."""
    df = spark.createDataFrame([(i, t, lang, "made up", len(t)) for i, t, lang in rows],
                               "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_documents_without_any_language_label_stay(spark, tmp_path):
    docs = documents(spark, tmp_path, [(1, "the cat went out", None), (2, "12 %", None), (3, "кот", None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (3, None)]


def test_one_row_of_each_group_of_near_copies_stays(spark, tmp_path):
    one, two, three, four = ("one two three four five", "other words stand in here", "nothing like the rest at all", "a text of its own again")
    docs = documents(spark, tmp_path, [(1, one, "en"), (1, one, "en"), (2, one, "en"), (2, two, "en"), (None, one, "en"),
                                       (None, three, "en"), (None, three, "en"), (5, four, "en")])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, one), (2, two), (None, three), (5, four)} and len(kept) == 4


def test_short_benchmark_items_delete_nothing(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, "yes"), (2, passage), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "yes it is", "en"), (2, f"so {passage.upper()} it is", "en"), (2, f"so {passage.upper()} it is", "en"), (3, None, "en"),
            (4, "", "en"), (5, "one two three four", "en"), (6, "yes it is", None), (6, "yes it is", None)]
    docs = documents(spark, tmp_path, [(i, t or "", lang) for i, t, lang in rows]).withColumn("text", F.nullif("text", F.lit("")))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 6]
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_masking_and_tokens_of_odd_rows(spark, tmp_path):
    # Invented data.
    docs = documents(spark, tmp_path, [(1, "write to a@b.example", "en"), (1, "write to a@b.example", "en"), (2, "", None), (3, "plain", "en")])
    docs = docs.withColumn("text", F.nullif("text", F.lit("")))
    masked = corpus_pipeline.mask_personal_data(spark, docs, str(tmp_path))
    assert masked.columns == corpus_pipeline.COLUMNS
    assert sorted((r.doc_id, r.text or "", r.n_chars) for r in masked.collect()) == [
        (1, "write to <EMAIL>", 16), (1, "write to <EMAIL>", 16), (2, "", None), (3, "plain", 5)]
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert len(tokens) == 4 and all(r.decodes_exactly and (len(r.ids) > 1) == bool(r.text) for r in tokens)
    for stage in (corpus_pipeline.mask_personal_data, corpus_pipeline.tokenize):
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []

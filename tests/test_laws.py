"""Laws that tie reports together, checked on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import census, orders, retail, story
from tessera.sources.text import read_delimited

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
def test_funnel_ends_at_the_cleaned_row_count(spark, name):
    folder = folder_of(name)
    steps = [r.rows for r in census.census_cleaning_funnel(spark, folder).orderBy("step_no").collect()]
    assert steps == sorted(steps, reverse=True)
    assert steps[0] == len(pd.read_parquet(f"{folder}/census_rows.parquet"))
    assert steps[-1] == census.clean_census(spark, folder).count()


@pytest.mark.parametrize("name", FOLDERS)
def test_category_counts_sum_to_rows(spark, name):
    folder = folder_of(name)
    n = len(pd.read_parquet(f"{folder}/census_rows.parquet"))
    sums = census.census_category_profile(spark, folder).groupBy("column_name").agg(F.sum("count").alias("s"))
    assert {r.s for r in sums.collect()} == {n}


@pytest.mark.parametrize("name", FOLDERS)
def test_word_counts_sum_to_token_total(spark, name):
    folder = folder_of(name)
    size = story.story_corpus_counts(spark, folder).first()
    counts = story.story_word_count(spark, folder)
    assert counts.agg(F.sum("count")).first()[0] == size.tokens
    assert counts.count() == size.distinct_tokens
    lines = pd.read_parquet(f"{folder}/story_lines.parquet")["value"]
    assert size.lines == len(lines)
    chars = story.story_char_counts(spark, folder).agg(F.sum("count")).first()[0]
    assert chars == sum(len(v.upper()) for v in lines)


@pytest.mark.parametrize("name", FOLDERS)
def test_join_audit_identity(spark, name):
    got = orders.order_product_join_counts(spark, folder_of(name)).first()
    assert got.joined_rows + got.unmatched_item_rows == got.item_rows


def test_text_delivery_equals_typed_read(spark):
    folder = folder_of("odd")
    from tessera.session import fresh_dir
    from tessera.sources.tables import RETAIL_LINES

    landing = fresh_dir(spark, "retail_text_law")
    lines = spark.read.parquet(f"{folder}/retail_lines.parquet")
    (lines.write.option("sep", ";").option("header", "true").option("quote", "").option("nullValue", "")
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(landing))
    parsed = retail.type_retail_lines(read_delimited(spark, landing, RETAIL_LINES, ";"))
    typed = retail.retail_typed_read(spark, folder)
    assert parsed.exceptAll(typed).count() == 0 and typed.exceptAll(parsed).count() == 0

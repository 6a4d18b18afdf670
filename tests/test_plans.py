"""Physical-plan properties the reports rely on for scale: broadcasts only of checked small
tables, top-k without a full sort, one scan per profile, pruned scans, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tessera.plans import census, orders, people, retail, story


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_flagship_reduces_the_catalogue_to_the_winners_before_any_shuffle(spark, folder):
    plan = plan_text(orders.top_products_by_revenue(spark, folder))
    assert plan.count("BroadcastHashJoin LeftSemi") and "SortMergeJoin" not in plan
    assert "ReadSchema: struct<product_id:int,product_name:string>" in plan


@pytest.mark.parametrize("report", [census.census_category_profile, census.census_sentinel_profile,
                                    census.census_describe, people.people_null_profile,
                                    census.census_cleaning_funnel, story.story_corpus_counts,
                                    retail.monthly_revenue_grid])
def test_profiles_scan_once(spark, folder, report):
    plan = plan_text(report(spark, folder))
    scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


@pytest.mark.parametrize("report", [
    orders.top_products_by_revenue, orders.order_items_with_names, orders.product_cogroup,
    retail.monthly_revenue_grid, retail.stock_code_set_ops, retail.invoice_date_parts,
    census.census_category_profile, people.people_string_functions, people.capitalized_names_sql,
    story.story_word_count, story.story_char_counts, story.story_line_forms,
])
def test_no_python_evaluation(spark, folder, report):
    plan = plan_text(report(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, folder):
    plan = plan_text(retail.quantity_counts_over_5(spark, folder))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,5)]" in plan


def test_skewed_groupings_combine_map_side(spark, folder):
    for report in (orders.product_cogroup, orders.order_product_join_counts):
        plan = plan_text(report(spark, folder))
        assert "partial_count" in plan


def test_lookup_above_the_broadcast_bound_splits_a_hot_key(spark):
    """Above the size bound the lookup is a shuffle join; adaptive execution splits the
    partition of a key that carries a third of the rows (thresholds lowered for small data)."""
    from pyspark.sql import functions as F

    from tessera.operators.joins import lookup

    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000)
        fact = spark.range(30000).select(hot.alias("k"), "id")
        dim = spark.range(1000).select(F.col("id").alias("k"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
        joined = lookup(fact, dim, "k", "k", ["name"], max_broadcast_rows=10)
        rows = joined.collect()
        assert len(rows) == 30000 and all(r.name == f"n{r.k}" for r in rows)
        plan = plan_text(joined)
        assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_invoice_codes_are_gathered_in_one_shuffle(spark, folder):
    plan = plan_text(retail.stock_codes_per_invoice(spark, folder))
    assert len([line for line in plan.splitlines() if line.startswith("(") and "Exchange" in line]) == 1

"""Reports on retail lines over time: trailing revenue, and cancellations against earlier purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import day_first_timestamp
from tessera.plans.retail import type_retail_lines
from tessera.session import saved
from tessera.sources.tables import read_table


def trailing_week_revenue(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Revenue of every country and day, and of the ``days`` up to it. Days without sales are included.

    Lines are summed up by country and day first. The frame spans days, not rows, so it is right however
    many rows a day has.
    """
    lines = type_retail_lines(read_table(spark, folder, "retail_lines"))
    daily = saved(lines.groupBy("country", F.to_date("invoice_ts").alias("day")).agg(F.sum("line_value").alias("revenue")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = daily.select("country").distinct().select("country", every_day.alias("day"))
    cells = grid.join(daily, ["country", "day"], "left").select(
        "country", "day", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    frame = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return cells.withColumn("week_revenue", F.sum("revenue").over(frame).cast("decimal(38,2)"))


TRAILING_WEEK_REVENUE_SQL = """
WITH v AS (SELECT country, try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M')::DATE AS day,
                  quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS value FROM retail_lines),
g AS (SELECT country, day::DATE AS day FROM (SELECT DISTINCT country FROM v),
             (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS day FROM v)),
d AS (SELECT g.country, g.day, COALESCE(SUM(value), 0) AS revenue FROM g LEFT JOIN v ON v.country = g.country AND v.day = g.day GROUP BY 1, 2)
SELECT country, day, revenue, SUM(revenue) OVER (PARTITION BY country ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_revenue
FROM d
"""


def cancellations_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled units of each customer and product, and how many of them an earlier purchase can explain.

    Up to any moment, no more units can be matched than were bought by then. So the units without a
    purchase are as many as cancellations were ever ahead of purchases.
    """
    lines = read_table(spark, folder, "retail_lines", ["invoice_no", "stock_code", "quantity", "invoice_date", "customer_id"])
    cancels = F.col("invoice_no").startswith("C")
    units = lambda condition, amount: F.sum(F.when(condition, amount).otherwise(0).cast("long"))
    moments = lines.select("customer_id", "stock_code", "invoice_no", "quantity", day_first_timestamp("invoice_date").alias("at")).where(
        "customer_id is not null and at is not null").groupBy("customer_id", "stock_code", "at").agg(
        units(cancels & (F.col("quantity") < 0), -F.col("quantity").cast("long")).alias("cancelled"),
        units(~cancels & (F.col("quantity") > 0), F.col("quantity")).alias("bought"))
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ahead = moments.withColumn("ahead", F.sum(F.col("cancelled") - F.col("bought")).over(so_far))
    totals = ahead.groupBy("customer_id", "stock_code").agg(
        F.sum("cancelled").alias("cancelled_units"), F.greatest(F.lit(0), F.max("ahead")).cast("long").alias("unmatched_units"))
    return totals.where("cancelled_units > 0").select(
        "customer_id", "stock_code", "cancelled_units", (F.col("cancelled_units") - F.col("unmatched_units")).alias("matched_units"), "unmatched_units")


CANCELLATIONS_WITHOUT_PURCHASE_SQL = """
WITH v AS (SELECT customer_id, stock_code, try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M') AS ts,
                  CASE WHEN starts_with(invoice_no, 'C') AND quantity < 0 THEN -quantity ELSE 0 END AS cancelled,
                  CASE WHEN NOT starts_with(invoice_no, 'C') AND quantity > 0 THEN quantity ELSE 0 END AS bought FROM retail_lines),
r AS (SELECT *, SUM(cancelled - bought) OVER (PARTITION BY customer_id, stock_code ORDER BY ts RANGE UNBOUNDED PRECEDING) AS ahead
      FROM v WHERE customer_id IS NOT NULL AND ts IS NOT NULL)
SELECT customer_id, stock_code, SUM(cancelled) AS cancelled_units, SUM(cancelled) - GREATEST(0, MAX(ahead)) AS matched_units,
       GREATEST(0, MAX(ahead)) AS unmatched_units
FROM r GROUP BY 1, 2 HAVING SUM(cancelled) > 0
"""

SQL_CHECKED_REPORTS = ["trailing_week_revenue", "cancellations_without_purchase"]

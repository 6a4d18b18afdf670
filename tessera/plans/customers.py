"""Reports on retail customers: what each is worth, and how many come back.

Lines are first reduced to one row per customer and invoice or month, which Spark combines before
the shuffle, so a customer with a large part of all lines burdens no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import day_first_timestamp, decimal_comma
from tessera.operators.scores import rank_scores
from tessera.session import saved
from tessera.sources.tables import read_table

CANCELLED = "C"


def value_scores(lines: DataFrame) -> DataFrame:
    """Per customer the days since the last purchase, orders and revenue, each scored from 1 to 5.

    Cancelled invoices reduce the revenue but are no purchases. Days count up to the latest date of
    any line. A customer without a dated purchase has the worst recency.
    """
    cancelled = F.col("invoice_no").startswith(CANCELLED)
    day = F.to_date(day_first_timestamp("invoice_date"))
    value = F.col("quantity").cast("decimal(10,0)") * decimal_comma("unit_price")
    invoices = lines.groupBy("customer_id", "invoice_no").agg(F.max(day).alias("day"), F.sum(value).alias("value"))
    customers = saved(invoices.groupBy("customer_id").agg(
        F.max("day").alias("latest"), F.max(F.when(~cancelled, F.col("day"))).alias("last_purchase"),
        F.count_if(~cancelled).alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    latest = customers.agg(F.max("latest")).first()[0]
    known = customers.where("customer_id is not null").select(
        "customer_id", "last_purchase", F.datediff(F.lit(latest).cast("date"), "last_purchase").alias("recency_days"),
        "orders", "revenue")
    return rank_scores(known, {
        "recency_score": F.coalesce(-F.col("recency_days"), F.lit(-(1 << 31))),
        "orders_score": F.col("orders"),
        "revenue_score": F.col("revenue"),
    })


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every retail customer scored from 1 to 5 on recency, number of orders and revenue."""
    return value_scores(read_table(spark, folder, "retail_lines", [
        "customer_id", "invoice_no", "invoice_date", "quantity", "unit_price"]))


CUSTOMER_VALUE_SCORES_SQL = """
WITH l AS (
  SELECT customer_id, invoice_no, starts_with(invoice_no, 'C') AS cancelled,
         try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M')::DATE AS day,
         quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS value
  FROM retail_lines
), c AS (
  SELECT customer_id, MAX(day) FILTER (WHERE NOT cancelled) AS last_purchase,
         COUNT(DISTINCT invoice_no) FILTER (WHERE NOT cancelled) AS orders,
         CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS revenue
  FROM l WHERE customer_id IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST((SELECT MAX(day) FROM l) - last_purchase AS INTEGER) AS recency_days FROM c)
SELECT customer_id, last_purchase, recency_days, orders, revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS orders_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM r
"""


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many of them bought again in each later
    month. Cancelled and undated lines and those without a customer are no purchases."""
    month = F.trunc(F.to_date(day_first_timestamp("invoice_date")), "month")
    bought = lines.where(F.col("customer_id").isNotNull() & ~F.col("invoice_no").startswith(CANCELLED))
    months = bought.select("customer_id", month.alias("month")).where("month is not null").distinct()
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    number = lambda c: F.year(c) * 12 + F.month(c)
    counts = joined.groupBy("cohort", (number("month") - number("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # All customers of a cohort bought in its first month. These windows hold one row a month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return cohort_retention(read_table(spark, folder, "retail_lines", ["customer_id", "invoice_no", "invoice_date"]))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT customer_id, date_trunc('month', try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M'))::DATE AS month
  FROM retail_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
), f AS (SELECT customer_id, MIN(month) AS cohort FROM p WHERE month IS NOT NULL GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, p.month) AS INTEGER) AS months_since,
       COUNT(DISTINCT p.customer_id) AS customers, s.cohort_size, COUNT(DISTINCT p.customer_id) / s.cohort_size AS share
FROM p JOIN f USING (customer_id) JOIN s ON s.cohort = f.cohort
WHERE p.month IS NOT NULL GROUP BY 1, 2, 4
"""

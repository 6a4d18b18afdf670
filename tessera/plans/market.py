"""Reports on orders, their lines and the customers who placed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import money
from tessera.operators.joins import broadcast_if_small
from tessera.operators.time_joins import overlapping_pairs
from tessera.sources.tables import read_table

# Levels of the revenue report, and the columns that each one groups by.
LEVELS = {"total": [], "region": ["region"], "nation": ["region", "nation"],
          "nation_segment": ["region", "nation", "segment"], "segment": ["segment"]}


def market_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per region, nation and segment of the customers. What can't be found is null.

    Lines are summed up by order before anything is joined to them, and orders by customer. Of several rows
    with one key, a lookup takes the smallest values.
    """
    def table(name: str, key: str, *columns: str) -> DataFrame:
        rows = read_table(spark, folder, name, [key, *columns]).where(F.col(key).isNotNull())
        return rows.groupBy(key).agg(F.min(F.struct(*columns)).alias("found")).select(key, "found.*")

    price, rate = (money(c) for c in ("l_extendedprice", "l_discount"))
    value = F.coalesce((price * (1 - rate)).cast("decimal(38,4)"), F.lit(0))
    lines = read_table(spark, folder, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount"])
    sums = lambda df, *keys: df.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    by_order = sums(lines.select(F.col("l_orderkey").alias("o_orderkey"), F.lit(1).alias("lines"), value.alias("revenue")), "o_orderkey")
    by_customer = sums(by_order.join(table("orders", "o_orderkey", "o_custkey"), "o_orderkey", "left"), "o_custkey")

    nations = table("nation", "n_nationkey", "n_name", "n_regionkey").join(
        table("region", "r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    customers = table("customer", "c_custkey", "c_nationkey", "c_mktsegment")
    placed = by_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left").join(
        broadcast_if_small(nations), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return sums(placed, F.col("r_name").alias("region"), F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment"))


def revenue_by_market_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line revenue by region, nation and market segment, with subtotals of every level.

    The grouping sets are applied to sums per region, nation and segment, so no line is copied for them.
    """
    names = LEVELS["nation_segment"]
    # Which columns a level leaves out, as a number with a bit for each.
    left_out = lambda columns: sum(1 << (len(names) - 1 - i) for i, name in enumerate(names) if name not in columns)
    level = F.element_at(F.create_map(*[F.lit(x) for name, columns in LEVELS.items() for x in (left_out(columns), name)]),
                         F.grouping_id().cast("int"))
    sets = [[F.col(c) for c in columns] for columns in LEVELS.values()]
    grouped = market_revenue(spark, folder).groupingSets(sets, *names).agg(
        level.alias("level"), F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    # The total of no lines would still be a row.
    return grouped.where("lines > 0").select("level", *names, "lines", "revenue")


REVENUE_BY_MARKET_LEVELS_SQL = """
WITH o AS (SELECT o_orderkey, MIN(o_custkey) AS o_custkey FROM orders GROUP BY 1),
l AS (SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment,
             COALESCE(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))), 0) AS revenue
      FROM lineitem LEFT JOIN o ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
      LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey)
SELECT CASE GROUPING(region, nation, segment) WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'nation'
            WHEN 0 THEN 'nation_segment' ELSE 'segment' END AS level,
       region, nation, segment, COUNT(*) AS lines, SUM(revenue) AS revenue
FROM l GROUP BY GROUPING SETS ((), (region), (region, nation), (region, nation, segment), (segment))
"""


def overlapping_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a customer's orders that were open at the same time, from the order to its last shipment.
    Of several rows with one order key, the smallest customer and day count."""
    orders = read_table(spark, folder, "orders", ["o_orderkey", "o_custkey", "o_orderdate"]).where(
        "o_custkey is not null and o_orderdate is not null").groupBy("o_orderkey").agg(
        F.min(F.struct("o_custkey", F.to_date("o_orderdate").alias("ordered"))).alias("o"))
    shipped = read_table(spark, folder, "lineitem", ["l_orderkey", "l_shipdate"]).groupBy("l_orderkey").agg(
        F.to_date(F.max("l_shipdate")).alias("shipped"))
    periods = orders.join(shipped, F.col("o_orderkey") == F.col("l_orderkey")).select(
        F.col("o.o_custkey").alias("custkey"), "o_orderkey", "o.ordered", "shipped")
    return overlapping_pairs(periods, "custkey", "o_orderkey", "ordered", "shipped").select(
        "custkey", F.col("first_key").alias("first_order"), F.col("second_key").alias("second_order"), "shared_from", "shared_to")


OVERLAPPING_OPEN_ORDERS_SQL = """
WITH o AS (SELECT o_orderkey AS k, o_custkey AS c, o_orderdate::DATE AS a FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY o_orderkey ORDER BY o_custkey, o_orderdate) = 1),
p AS (SELECT k, c, a, b FROM o JOIN (SELECT l_orderkey, MAX(l_shipdate)::DATE AS b FROM lineitem GROUP BY 1) ON l_orderkey = k WHERE a <= b)
SELECT x.c AS custkey, x.k AS first_order, y.k AS second_order, GREATEST(x.a, y.a) AS shared_from, LEAST(x.b, y.b) AS shared_to
FROM p x JOIN p y ON x.c = y.c AND x.k < y.k AND GREATEST(x.a, y.a) <= LEAST(x.b, y.b)
"""

SQL_CHECKED_REPORTS = ["revenue_by_market_levels", "overlapping_open_orders"]

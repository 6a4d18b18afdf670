"""Web-shop order-line reports over ``order_items`` and the ``products`` catalogue.

The catalogue is small and does not grow with the order volume, so it reaches the order
lines through a size-checked broadcast. Product popularity is heavily skewed; every grouping
by product is a partial (map-side) aggregate first, so a hot product never funnels its raw
rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import int_div, money
from tessera.operators.joins import cogroup_lists, join_audit, keys_absent_from, lookup, nested_pairs
from tessera.operators.ranking import top_k
from tessera.session import saved
from tessera.sources.tables import read_table


def top_products(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the highest revenue, with their catalogue names.

    Revenue sums each line's subtotal rounded half-up to cents, exactly, as a decimal. Ranking
    is by id (ties by the smaller id), and names are attached only to the k winners.
    """
    revenue = items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum(money("order_item_subtotal")).cast("decimal(38,2)").alias("revenue")
    )
    order = [F.desc("revenue"), F.asc("product_id")]
    best = saved(top_k(revenue, order, k, rank_col=None))
    # The catalogue shrinks to the winners where it is read, whatever its size.
    sought = products.join(F.broadcast(best.select("product_id")), "product_id", "left_semi")
    named = best.join(F.broadcast(sought), "product_id", "left")
    return named.select("product_id", "product_name", "revenue").orderBy(*order)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest exact revenue, with their catalogue names."""
    items = read_table(spark, folder, "order_items", ["order_item_product_id", "order_item_subtotal"])
    products = read_table(spark, folder, "products", ["product_id", "product_name"])
    return top_products(items, products, k=10)


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH revenue AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(ROUND(CAST(order_item_subtotal AS DOUBLE), 2)::DECIMAL(18,2)) AS DECIMAL(38,2)) AS revenue
  FROM order_items GROUP BY 1
), best AS (
  SELECT * FROM revenue ORDER BY revenue DESC, product_id ASC LIMIT 10
)
SELECT b.product_id, p.product_name, b.revenue
FROM best b LEFT JOIN products p ON p.product_id = b.product_id
ORDER BY b.revenue DESC, b.product_id ASC
"""


def order_items_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its product name and category; nulls when the catalogue lacks the id."""
    items = read_table(spark, folder, "order_items", ["order_item_id", "order_item_product_id"])
    products = read_table(spark, folder, "products", ["product_id", "product_name", "product_category_id"])
    named = lookup(items, products, "order_item_product_id", "product_id", ["product_name", "product_category_id"])
    return named.select(
        "order_item_id", F.col("order_item_product_id").alias("product_id"), "product_name", "product_category_id"
    )


ORDER_ITEMS_WITH_NAMES_SQL = """
SELECT i.order_item_id, i.order_item_product_id AS product_id, p.product_name, p.product_category_id
FROM order_items i LEFT JOIN products p ON p.product_id = i.order_item_product_id
"""


def products_never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products that no order line refers to."""
    items = read_table(spark, folder, "order_items", ["order_item_product_id"])
    products = read_table(spark, folder, "products", ["product_id", "product_name", "product_price"])
    return keys_absent_from(products, "product_id", items, "order_item_product_id")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name, product_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_product_id = p.product_id)
"""


def product_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id on either side: its ordered quantities and its catalogue prices, sorted."""
    items = read_table(spark, folder, "order_items", ["order_item_product_id", "order_item_quantity"])
    products = read_table(spark, folder, "products", ["product_id", "product_price"])
    return cogroup_lists(items, products, "order_item_product_id", "product_id",
                         "order_item_quantity", "product_price", "product_id", "quantities", "prices")


PRODUCT_COGROUP_SQL = """
WITH q AS (
  SELECT order_item_product_id AS product_id, list_sort(list(order_item_quantity)) AS quantities
  FROM order_items GROUP BY 1
), p AS (
  SELECT product_id, list_sort(list(product_price)) AS prices FROM products GROUP BY 1
)
SELECT COALESCE(q.product_id, p.product_id) AS product_id,
       COALESCE(q.quantities, []::INTEGER[]) AS quantities,
       COALESCE(p.prices, []::FLOAT[]) AS prices
FROM q FULL OUTER JOIN p ON q.product_id = p.product_id
"""


def order_item_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each matching (order line, product) pair, each side kept whole as a nested record."""
    items = read_table(spark, folder, "order_items")
    products = read_table(spark, folder, "products")
    return nested_pairs(items, products, ("order_item_product_id", "product_id"), "item", "product")


def order_items_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, total quantity, total subtotal in exact cents and integer mean quantity per line."""
    items = read_table(spark, folder, "order_items", ["order_item_quantity", "order_item_subtotal"])
    totals = items.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.coalesce(F.sum(money("order_item_subtotal")), F.lit(0)).cast("decimal(38,2)").alias("subtotal_sum"),
    )
    return totals.withColumn("int_mean_quantity", int_div("quantity_sum", "n").cast("bigint"))


ORDER_ITEMS_TOTALS_SQL = """
SELECT COUNT(*) AS n,
       CAST(COALESCE(SUM(order_item_quantity), 0) AS BIGINT) AS quantity_sum,
       CAST(COALESCE(SUM(ROUND(CAST(order_item_subtotal AS DOUBLE), 2)::DECIMAL(18,2)), 0) AS DECIMAL(38,2)) AS subtotal_sum,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(TRUNC(COALESCE(SUM(order_item_quantity), 0) / COUNT(*)) AS BIGINT) END AS int_mean_quantity
FROM order_items
"""


def cheapest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lines with the lowest subtotal (ties by line id), ranked."""
    items = read_table(spark, folder, "order_items", ["order_item_id", "order_item_product_id", "order_item_subtotal"])
    return top_k(items, [F.asc("order_item_subtotal"), F.asc("order_item_id")], 10, rank_col="rank") \
        .withColumn("rank", F.col("rank").cast("int"))


CHEAPEST_ORDER_LINES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_item_subtotal, order_item_id) AS INTEGER) AS rank,
       order_item_id, order_item_product_id, order_item_subtotal
FROM order_items ORDER BY order_item_subtotal, order_item_id LIMIT 10
"""


def order_items_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample lines with replacement at a tenth of the rows (seed 46); rows may repeat."""
    items = read_table(spark, folder, "order_items")
    return items.sample(withReplacement=True, fraction=0.1, seed=46)


def order_product_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side, joined rows and unmatched order lines, from per-key counts."""
    items = read_table(spark, folder, "order_items", ["order_item_product_id"])
    products = read_table(spark, folder, "products", ["product_id"])
    return join_audit(items, products, "order_item_product_id", "product_id")


ORDER_PRODUCT_JOIN_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM order_items) AS item_rows,
       (SELECT COUNT(*) FROM products) AS product_rows,
       (SELECT COUNT(*) FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id) AS joined_rows,
       (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS
          (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)) AS unmatched_item_rows
"""


def bought_together(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that most orders hold along with it, with their names.

    An order's products are few and count once each. Every two of them are paired in one order
    only, and each product with itself, which counts its orders in the same pass; the other
    direction is added to the counts, not to the pairs. A join by order lets adaptive execution
    split an order that is unusually large.
    """
    held = items.select(F.col("order_item_order_id").alias("order_id"),
                        F.col("order_item_product_id").alias("product_id")).distinct()
    others = held.withColumnRenamed("product_id", "companion_id")
    pairs = saved(held.join(others, "order_id").where("product_id <= companion_id").groupBy(
        "product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = pairs.where("product_id = companion_id").select("product_id", F.col("orders_together").alias("orders"))
    apart = pairs.where("product_id < companion_id")
    both = apart.union(apart.select("companion_id", "product_id", "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(orders, "product_id")
    named = lookup(best, products, "companion_id", "product_id", [F.col("product_name").alias("companion_name")])
    return named.select("product_id", "rank", "companion_id", "companion_name", "orders_together",
                        (F.col("orders_together") / F.col("orders")).alias("share"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five products most often bought in the same order."""
    items = read_table(spark, folder, "order_items", ["order_item_order_id", "order_item_product_id"])
    return bought_together(items, read_table(spark, folder, "products", ["product_id", "product_name"]))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
n AS (SELECT p, COUNT(*) AS orders FROM h GROUP BY 1),
t AS (SELECT a.p, b.p AS q, COUNT(*) AS together FROM h a JOIN h b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY p ORDER BY together DESC, q) AS rank FROM t)
SELECT r.p AS product_id, CAST(rank AS INTEGER) AS rank, q AS companion_id, product_name AS companion_name,
       together AS orders_together, together / orders AS share
FROM r JOIN n ON n.p = r.p LEFT JOIN products ON products.product_id = q WHERE rank <= 5
"""

__all__ = [
    "bought_together", "cheapest_order_lines", "order_item_product_pairs", "order_items_sample",
    "order_items_totals", "order_items_with_names", "order_product_join_counts", "product_cogroup",
    "products_bought_together", "products_never_ordered", "top_products", "top_products_by_revenue",
]

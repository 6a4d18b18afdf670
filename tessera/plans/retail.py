"""Online-retail reports over ``retail_lines``: raw text lines of invoices, as typed by hand.

Prices are decimal-comma text and invoice dates are day-first text with or without zero
padding, spaces or junk. They are parsed inline with JVM-side expressions, summed as exact
decimals, and unreadable values become null rather than failing the job. One country holds
most invoices and one stock code a tenth of all lines; every grouping is a partial aggregate,
so those hot keys are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import day_first_timestamp, decimal_comma, text_to_int
from tessera.operators.profiling import text_profile
from tessera.session import fresh_dir
from tessera.sources.csv import read_csv
from tessera.sources.tables import RETAIL_LINES, read_table

TYPED_RETAIL_DDL = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp, "
    "unit_price decimal(18,2), customer_id int, country string, line_value decimal(29,2)"
)


def type_retail_lines(lines: DataFrame) -> DataFrame:
    """Typed view of raw retail lines: parsed timestamp and price, and the line value."""
    price = decimal_comma("unit_price")
    return lines.select(
        "invoice_no", "stock_code", "description", "quantity",
        day_first_timestamp("invoice_date").alias("invoice_ts"),
        price.alias("unit_price"),
        "customer_id", "country",
        (F.col("quantity").cast("decimal(10,0)") * price).cast("decimal(29,2)").alias("line_value"),
    )


def write_and_reread(df: DataFrame, path: str, ddl: str, mode: str = "errorifexists") -> DataFrame:
    """Persist a typed table as Parquet and read it back with a declared schema.

    The re-read also cuts the lineage: later actions start from the written files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(ddl).parquet(path)


def retail_typed_read(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw retail lines typed (timestamp, decimal price, line value), written as Parquet to ``out``
    (replacing what it holds; a fresh folder if not given) and read back with the declared schema."""
    lines = spark.read.schema(RETAIL_LINES).parquet(f"{folder.rstrip('/')}/retail_lines.parquet")
    return write_and_reread(type_retail_lines(lines), out or fresh_dir(spark, "retail_typed"), TYPED_RETAIL_DDL,
                            mode="overwrite")


RETAIL_TYPED_READ_SQL = """
SELECT invoice_no, stock_code, description, quantity,
       try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M')::TIMESTAMPTZ AS invoice_ts,
       TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS unit_price,
       customer_id, country,
       CAST(quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS line_value
FROM retail_lines
"""


def cancelled_total(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Signed value of cancelled lines (invoice number starts with ``prefix``).

    Grouping by a constant flag rather than a global aggregate gives no row at all when
    nothing is cancelled. Lines with an unreadable price add nothing.
    """
    value = F.col("quantity").cast("decimal(10,0)") * decimal_comma("unit_price")
    cancelled = lines.where(F.col("invoice_no").startswith(prefix))
    return cancelled.groupBy(F.lit(True).alias("is_cancelled")).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("total_value")
    )


def cancelled_invoice_total(spark: SparkSession, folder: str) -> DataFrame:
    """Signed value of all cancelled lines (invoice numbers starting with C); no row when none."""
    return cancelled_total(read_table(spark, folder, "retail_lines", ["invoice_no", "quantity", "unit_price"]))


CANCELLED_INVOICE_TOTAL_SQL = """
SELECT true AS is_cancelled,
       CAST(COALESCE(SUM(quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS total_value
FROM retail_lines WHERE starts_with(invoice_no, 'C')
HAVING COUNT(*) > 0
"""


def keyword_lines(lines: DataFrame, keyword: str, min_price: float) -> DataFrame:
    """Lines whose description contains ``keyword`` (case-sensitive) and price exceeds ``min_price``."""
    price = decimal_comma("unit_price")
    return lines.where(F.col("description").contains(keyword) & (price > F.lit(min_price))) \
        .withColumn("price", price)


def keyword_lines_over_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lines mentioning COFFEE whose price exceeds 20, with the parsed price."""
    return keyword_lines(read_table(spark, folder, "retail_lines"), "COFFEE", 20)


KEYWORD_LINES_OVER_PRICE_SQL = """
SELECT *, TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS price FROM retail_lines
WHERE contains(description, 'COFFEE') AND TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) > 20
"""

AVG_QUANTITY_BY_DESCRIPTION_QUERY = """
SELECT description, COUNT(*) AS lines, AVG(quantity) AS avg_quantity
FROM {view}
GROUP BY description
ORDER BY avg_quantity ASC, description ASC NULLS FIRST
"""


def avg_quantity_by_description(spark: SparkSession, folder: str, view: str = "retail_lines_view") -> DataFrame:
    """Mean quantity per description through SQL over a cached, named view.

    Only the two columns the query reads are cached, so the in-memory copy stays a fraction
    of the table.
    """
    if spark.catalog.tableExists(view):
        # Release the cache an earlier call left under this name before the view is replaced.
        spark.catalog.uncacheTable(view)
    read_table(spark, folder, "retail_lines", ["description", "quantity"]).createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)
    return spark.sql(AVG_QUANTITY_BY_DESCRIPTION_QUERY.format(view=view))


AVG_QUANTITY_BY_DESCRIPTION_SQL = AVG_QUANTITY_BY_DESCRIPTION_QUERY.format(view="retail_lines")


def invoice_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct invoice date text parsed, with formatted forms, year, epoch seconds and the date 365 days on."""
    dates = read_table(spark, folder, "retail_lines", ["invoice_date"]) \
        .where(F.col("invoice_date").isNotNull()).distinct()
    ts = day_first_timestamp("invoice_date")
    day = F.to_date(ts)
    plus = F.date_add(day, 365)
    return dates.select(
        "invoice_date",
        ts.alias("ts"),
        day.alias("day"),
        F.date_format(ts, "dd/MM/yyyy HH:mm:ss").alias("eu_text"),
        F.date_format(ts, "MM-dd-yyyy HH:mm:ss").alias("us_text"),
        F.year(ts).alias("year"),
        F.unix_timestamp(ts).alias("epoch_seconds"),
        plus.alias("plus_365"),
        F.datediff(plus, day).alias("days_between"),
    )


INVOICE_DATE_PARTS_SQL = """
WITH d AS (SELECT DISTINCT invoice_date FROM retail_lines WHERE invoice_date IS NOT NULL),
p AS (SELECT invoice_date, try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M') AS t FROM d)
SELECT invoice_date, t::TIMESTAMPTZ AS ts, t::DATE AS day,
       strftime(t, '%d/%m/%Y %H:%M:%S') AS eu_text, strftime(t, '%m-%d-%Y %H:%M:%S') AS us_text,
       CAST(year(t) AS INTEGER) AS year, CAST(epoch(t) AS BIGINT) AS epoch_seconds,
       (t::DATE + 365) AS plus_365, CAST(CASE WHEN t IS NULL THEN NULL ELSE 365 END AS INTEGER) AS days_between
FROM p
"""


def month_grid_revenue(lines: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Revenue and counted lines for every (country, month) between two months inclusive.

    One aggregate per (country, month) over all lines of known country, with the month null
    when the date is unreadable or outside the period, gives the cells. Those of a country, at
    most one a month, become a map; exploding the months of the period and looking each up
    gives the dense grid from a single scan, empty cells counting zero.
    """
    ts = day_first_timestamp("invoice_date")
    price = decimal_comma("unit_price")
    first, last = F.lit(first_month), F.lit(last_month)
    month = F.trunc(F.to_date(ts), "month")
    in_period = F.when((month >= first) & (month <= last), month)
    value = F.col("quantity").cast("decimal(10,0)") * price
    per_country = lines.where(F.col("country").isNotNull()) \
        .select("country", in_period.alias("month"), value.alias("value")) \
        .groupBy("country", "month").agg(F.sum("value").alias("revenue"), F.count("value").alias("lines"))
    cell = F.when(F.col("month").isNotNull(), F.struct("month", F.struct("revenue", "lines")))
    cells = per_country.groupBy("country").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"))
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    found = cells.select("country", "cells", F.explode(months).alias("month")).withColumn("cell", F.try_element_at("cells", "month"))
    return found.select(
        "country", "month",
        F.coalesce("cell.revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce("cell.lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def monthly_revenue_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count for every country and every month from December 2023 to December 2024."""
    lines = read_table(spark, folder, "retail_lines", ["country", "invoice_date", "quantity", "unit_price"])
    return month_grid_revenue(lines, dt.date(2023, 12, 1), dt.date(2024, 12, 1))


MONTHLY_REVENUE_GRID_SQL = """
WITH v AS (
  SELECT country, date_trunc('month', try_strptime(trim(invoice_date), '%d.%m.%Y %H:%M'))::DATE AS month,
         quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS value
  FROM retail_lines WHERE country IS NOT NULL
), cells AS (
  SELECT country, month, SUM(value) AS revenue, COUNT(*) AS lines FROM v
  WHERE value IS NOT NULL AND month BETWEEN DATE '2023-12-01' AND DATE '2024-12-01' GROUP BY 1, 2
), grid AS (
  SELECT c.country, m.month::DATE AS month
  FROM (SELECT DISTINCT country FROM retail_lines WHERE country IS NOT NULL) c,
       (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS month) m
)
SELECT g.country, g.month, CAST(COALESCE(c.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(c.lines, 0) AS BIGINT) AS lines
FROM grid g LEFT JOIN cells c ON c.country = g.country AND c.month = g.month
"""


def stock_codes_per_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted stock codes per invoice number, repeats kept, and the invoice's line count.

    An invoice has few lines and fewer repeats, so they are gathered in one shuffle.
    """
    lines = read_table(spark, folder, "retail_lines", ["invoice_no", "stock_code"])
    codes = lines.groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    return codes.select("invoice_no", "codes", F.size("codes").cast("bigint").alias("n_lines"))


STOCK_CODES_PER_INVOICE_SQL = """
SELECT invoice_no, list_sort(list(stock_code)) AS codes, COUNT(*) AS n_lines FROM retail_lines GROUP BY 1
"""


def quantity_counts_over_5(spark: SparkSession, folder: str) -> DataFrame:
    """Count per quantity, kept where the quantity (the key) exceeds five.

    Filtering on the grouping key commutes with the aggregate, so the predicate runs before
    the shuffle and is pushed into the Parquet scan.
    """
    lines = read_table(spark, folder, "retail_lines", ["quantity"])
    return lines.where(F.col("quantity") > 5).groupBy("quantity").agg(F.count(F.lit(1)).alias("count"))


QUANTITY_COUNTS_OVER_5_SQL = """
SELECT quantity, COUNT(*) AS count FROM retail_lines GROUP BY quantity HAVING quantity > 5
"""


def distinct_invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (invoice number, date text, customer, country) headers, by invoice number."""
    lines = read_table(spark, folder, "retail_lines", ["invoice_no", "invoice_date", "customer_id", "country"])
    return lines.distinct().orderBy("invoice_no")


DISTINCT_INVOICE_HEADERS_SQL = """
SELECT DISTINCT invoice_no, invoice_date, customer_id, country FROM retail_lines ORDER BY invoice_no
"""


def code_comparison(lines: DataFrame, feed: DataFrame, code: str = "stock_code") -> DataFrame:
    """Occurrences of each code on both sides, shared codes, and line codes absent from the feed.

    ``lines_only`` keeps duplicates (an RDD-style subtract); ``both`` is the distinct
    intersection. Both sides are counted per code before the full join.
    """
    lc = lines.groupBy(code).agg(F.count(F.lit(1)).alias("in_lines"))
    fc = feed.groupBy(code).agg(F.count(F.lit(1)).alias("in_feed"))
    joined = lc.join(fc, code, "full")
    in_lines = F.coalesce("in_lines", F.lit(0)).cast("bigint")
    in_feed = F.coalesce("in_feed", F.lit(0)).cast("bigint")
    return joined.select(
        code, in_lines.alias("in_lines"), in_feed.alias("in_feed"),
        ((in_lines > 0) & (in_feed > 0)).alias("both"),
        F.when(in_feed == 0, in_lines).otherwise(F.lit(0)).cast("bigint").alias("lines_only"),
    )


def stock_code_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes of the batch lines against the event feed: counts on each side, shared, lines-only."""
    lines = read_table(spark, folder, "retail_lines", ["stock_code"])
    feed = read_table(spark, folder, "retail_feed", ["stock_code"])
    return code_comparison(lines, feed)


STOCK_CODE_SET_OPS_SQL = """
WITH l AS (SELECT stock_code, COUNT(*) AS n FROM retail_lines GROUP BY 1),
f AS (SELECT stock_code, COUNT(*) AS n FROM retail_feed GROUP BY 1)
SELECT COALESCE(l.stock_code, f.stock_code) AS stock_code,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS in_lines, CAST(COALESCE(f.n, 0) AS BIGINT) AS in_feed,
       COALESCE(l.n, 0) > 0 AND COALESCE(f.n, 0) > 0 AS both,
       CAST(CASE WHEN COALESCE(f.n, 0) = 0 THEN COALESCE(l.n, 0) ELSE 0 END AS BIGINT) AS lines_only
FROM l FULL OUTER JOIN f ON l.stock_code = f.stock_code
"""


def price_bands(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per whole-number price band. The band is the price cut toward zero;
    lines without a readable price, or with one beyond the integer range, share a null band."""
    band = text_to_int(F.replace(F.trim("unit_price"), F.lit(","), F.lit("."))).try_cast("int")
    value = F.col("quantity").cast("decimal(10,0)") * decimal_comma("unit_price")
    return lines.select(band.alias("price_band"), "quantity", value.alias("value")).groupBy("price_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("price_band").isNotNull(), F.col("value"))).cast("decimal(38,2)").alias("revenue"))


def retail_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Retail lines, units and revenue by whole-number price."""
    return price_bands(read_table(spark, folder, "retail_lines", ["unit_price", "quantity"]))


RETAIL_PRICE_BANDS_SQL = """
WITH p AS (
  SELECT quantity, TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) AS price,
         TRY_CAST(trunc(TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS price_band
  FROM retail_lines
)
SELECT price_band, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CASE WHEN price_band IS NOT NULL THEN quantity * price END) AS DECIMAL(38,2)) AS revenue
FROM p GROUP BY 1
"""


def delivered_column_profile(spark: SparkSession, path: str) -> DataFrame:
    """What the columns of a delivered retail file hold, read as plain text: filled fields, whole
    numbers, decimal-comma numbers, day-first times and the longest field. Tells which type each
    column can take before one is declared."""
    text = ", ".join(f"`{c}` string" for c in RETAIL_LINES.names)
    lines = read_csv(spark, path, schema=text, sep=";", escape='"', multiLine="true")
    # Parsing a field that is no time is slow, so those without a time's marks aren't tried.
    marked = lambda c: c.contains(".") & c.contains(":")
    return text_profile(lines, {
        "filled": lambda c: F.length(c) > 0,
        "whole_numbers": lambda c: c.rlike(r"\A-?[0-9]+\z"),
        "comma_numbers": lambda c: c.rlike(r"\A-?[0-9]+,[0-9]+\z"),
        "day_first_times": lambda c: F.when(marked(c), day_first_timestamp(c)).isNotNull(),
    })

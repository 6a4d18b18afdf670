"""Loading the workload's Parquet tables and their declared schemas.

Each table is one Parquet file ``<folder>/<name>.parquet``. Reads name only the columns a
job uses, so the scan's ``ReadSchema`` stays narrow and filters are pushed to the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, optionally projected to ``columns``.

    Known tables are read with their declared schema, so no file footers are read to infer
    one before the job starts.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


RETAIL_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

RETAIL_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("invoice_no", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("invoice_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.IntegerType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.FloatType()),
    T.StructField("order_item_product_price", T.FloatType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_category_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", T.FloatType()),
    T.StructField("product_image", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("assets", T.StringType()),
])

CENSUS_TEXT_COLUMNS = [
    "workclass", "education", "marital_status", "occupation", "relationship",
    "race", "sex", "native_country", "output",
]
CENSUS_NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

KAFKA_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The eighteen health and economic indicators of the life-expectancy table, in table order.
LIFE_INDICATORS = [
    "adult_mortality", "infant_deaths", "alcohol", "percentage_expenditure", "hepatitis_b",
    "measles", "bmi", "under_five_deaths", "polio", "total_expenditure", "diphtheria",
    "hiv_aids", "gdp", "population", "thinness_1_19_years", "thinness_5_9_years",
    "income_composition_of_resources", "schooling",
]

CENSUS_ROWS = T.StructType(
    [T.StructField("split", T.StringType()), T.StructField("age", T.IntegerType()),
     T.StructField("workclass", T.StringType()), T.StructField("fnlwgt", T.IntegerType()),
     T.StructField("education", T.StringType()), T.StructField("education_num", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["marital_status", "occupation", "relationship", "race", "sex"]]
    + [T.StructField(c, T.IntegerType()) for c in ["capital_gain", "capital_loss", "hours_per_week"]]
    + [T.StructField("native_country", T.StringType()), T.StructField("output", T.StringType())]
)

AD_SPEND = T.StructType([T.StructField("id", T.LongType())]
                        + [T.StructField(c, T.DoubleType()) for c in ["tv", "radio", "newspaper", "sales"]])

LIFE_EXPECTANCY = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType()),
     T.StructField("status", T.StringType()), T.StructField("life_expectancy", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in LIFE_INDICATORS]
)

MALL_SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("annual_income", T.IntegerType()),
    T.StructField("spending_score", T.IntegerType()),
])

STORY_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])

# Event times are stored without a zone and mean UTC; read as timestamps, they are taken as such.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "events": EVENTS,
    "retail_lines": RETAIL_LINES, "retail_feed": RETAIL_FEED, "order_items": ORDER_ITEMS, "products": PRODUCTS,
    "people": PEOPLE, "census_rows": CENSUS_ROWS, "ad_spend": AD_SPEND, "life_expectancy": LIFE_EXPECTANCY,
    "mall_shoppers": MALL_SHOPPERS, "story_lines": STORY_LINES, "kafka_messages": KAFKA_ENVELOPE,
}

"""Reports over hand-entered personal records (``people``, Turkish text).

Names and cities arrive padded and in mixed case, jobs are spelled inconsistently, and some
incomes and ages are missing. Case mapping follows Spark's locale-independent rules, so
'İzmir' upper-cases to 'İZMIR'. Groupings are by the job exactly as stored.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import capitalize_words, space_tokens, split_label, title_words
from tessera.functions.sql import register_sql_functions
from tessera.operators.cleaning import blank_to_default
from tessera.operators.profiling import null_profile
from tessera.session import fresh_dir
from tessera.sources.csv import read_csv, write_and_reread_csv, write_csv
from tessera.sources.tables import PEOPLE, read_table

UNKNOWN = "Bilinmiyor"  # "unknown": the fill value for a missing gender or city
SPLIT_SEED = 142


def standardise_people(people: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Trimmed, title-cased names; upper-cased trimmed cities; missing gender and city filled.

    The fill value is applied after case mapping, so it is never upper-cased.
    """
    city = F.when(F.col("city").isNull() | (F.trim("city") == ""), F.lit(unknown)) \
        .otherwise(F.upper(F.trim("city")))
    return people.select(
        "row_no",
        title_words(F.trim("name")).alias("name"),
        "age",
        blank_to_default("gender", unknown).alias("gender"),
        "job",
        city.alias("city"),
        "monthly_income",
        "assets",
    )


def clean_people(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Standardise the records, write them as CSV with a header to ``out`` (replacing what it
    holds; a fresh folder if not given) and return the rows read back with the table's schema."""
    cleaned = standardise_people(read_table(spark, folder, "people"))
    return write_and_reread_csv(cleaned, out or fresh_dir(spark, "clean_people"), PEOPLE, mode="overwrite")


def people_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write people as CSV with a header and read them back with inferred column types."""
    path = fresh_dir(spark, "people_csv")
    write_csv(read_table(spark, folder, "people"), path)
    return read_csv(spark, path, infer=True, empty_as_null=False, multiLine="true")


def mean_income_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """People, income sum and mean income per job exactly as written."""
    people = read_table(spark, folder, "people", ["job", "monthly_income"])
    return people.groupBy("job").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("monthly_income").alias("income_sum"),
        F.avg("monthly_income").alias("mean_income"),
    )


MEAN_INCOME_BY_JOB_SQL = """
SELECT job, COUNT(*) AS people, SUM(monthly_income) AS income_sum, AVG(monthly_income) AS mean_income
FROM people GROUP BY job
"""


def department_averages_over_25(spark: SparkSession, folder: str) -> DataFrame:
    """Members, mean age and mean income per job among people older than 25."""
    people = read_table(spark, folder, "people", ["job", "age", "monthly_income"])
    return people.where(F.col("age") > 25).groupBy("job").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("age").alias("mean_age"),
        F.avg("monthly_income").alias("mean_income"),
    )


DEPARTMENT_AVERAGES_OVER_25_SQL = """
SELECT job, COUNT(*) AS members, AVG(age) AS mean_age, AVG(monthly_income) AS mean_income
FROM people WHERE age > 25 GROUP BY job
"""


def job_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """People per job, most frequent first (ties by job)."""
    people = read_table(spark, folder, "people", ["job"])
    return people.groupBy("job").agg(F.count(F.lit(1)).alias("people")).orderBy(F.desc("people"), F.asc("job"))


JOB_FREQUENCY_SQL = "SELECT job, COUNT(*) AS people FROM people GROUP BY job ORDER BY people DESC, job ASC"

CITY_COUNT_QUERY = """
SELECT city, COUNT(city) AS n FROM {view} GROUP BY city ORDER BY n DESC, city ASC
"""


@F.pandas_udf(T.StructType().add("spelling", T.StringType()).add("plain", T.StringType()))
def spelling_forms(jobs: pd.Series) -> pd.DataFrame:
    """Each text without surrounding white space, and its plain form: single spaces, no accents or
    dots, case folded, and the dotless i as an i."""
    def plain(job: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", " ".join(job.split())) if not unicodedata.combining(c))
        return "".join(letters).casefold().replace("ı", "i")

    return pd.DataFrame({"spelling": jobs.str.strip(), "plain": jobs.map(plain, na_action="ignore")}, dtype=object)


def job_spellings_unified(spark: SparkSession, folder: str) -> DataFrame:
    """One spelling for all job names that differ only in case, accents or white space: the most
    frequent, or of equals the first by code point.

    People are counted per stored name first, so only distinct names are compared."""
    jobs = read_table(spark, folder, "people", ["job"]).groupBy("job").agg(F.count(F.lit(1)).alias("people"))
    jobs = jobs.withColumn("form", spelling_forms("job")).select("job", "people", "form.*")
    spellings = jobs.groupBy("plain", "spelling").agg(F.sum("people").alias("people"))
    chosen = spellings.groupBy("plain").agg(F.min(F.struct(-F.col("people"), "spelling"))["spelling"].alias("unified_job"))
    return jobs.join(chosen, jobs["plain"].eqNullSafe(chosen["plain"])).select("job", "people", "unified_job")


JOB_SPELLINGS_UNIFIED_SQL = r"""
WITH j AS (
  SELECT job, COUNT(*) AS people, regexp_replace(job, '^\s+|\s+$', '', 'g') AS spelling FROM people GROUP BY job
), f AS (
  SELECT *, replace(lower(strip_accents(regexp_replace(spelling, '\s+', ' ', 'g'))), 'ı', 'i') AS plain,
         SUM(people) OVER (PARTITION BY spelling) AS spelled
  FROM j
)
SELECT job, people, FIRST_VALUE(spelling) OVER (PARTITION BY plain ORDER BY spelled DESC, spelling) AS unified_job
FROM f
"""


def city_count_sql(spark: SparkSession, folder: str, view: str = "people_view") -> DataFrame:
    """COUNT(city) per stored city through SQL over a named view; the null group counts 0."""
    read_table(spark, folder, "people", ["city"]).createOrReplaceTempView(view)
    return spark.sql(CITY_COUNT_QUERY.format(view=view))


CITY_COUNT_SQL_SQL = CITY_COUNT_QUERY.format(view="people")


def people_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of the people table, in table order."""
    return null_profile(read_table(spark, folder, "people"))


PEOPLE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM people"
    for c in ["row_no", "name", "age", "gender", "job", "city", "monthly_income", "assets"]
)


def people_assets_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of the '|'-separated asset list, with its position and the first piece."""
    people = read_table(spark, folder, "people", ["row_no", "assets"])
    pieces = F.split(F.col("assets"), r"\|", -1)
    return people.select("row_no", pieces.alias("__p")).select(
        "row_no", F.posexplode("__p").alias("pos", "asset"), F.get("__p", 0).alias("first_asset")
    ).select("row_no", F.col("pos").cast("int"), "asset", "first_asset")


PEOPLE_ASSETS_EXPLODED_SQL = """
SELECT row_no, CAST(pos - 1 AS INTEGER) AS pos, parts[pos] AS asset, parts[1] AS first_asset
FROM (SELECT row_no, string_split(assets, '|') AS parts FROM people WHERE assets IS NOT NULL) p,
     range(1, len(parts) + 1) r(pos)
"""


def people_string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: name and city joined, formatted income, capitalised name, length, pieces, second piece and collapsed spacing."""
    people = read_table(spark, folder, "people", ["row_no", "name", "city", "monthly_income"])
    parts = space_tokens("name")
    return people.select(
        "row_no",
        F.concat("name", F.lit(" - "), "city").alias("name_city"),
        F.format_number("monthly_income", 2).alias("income_text"),
        capitalize_words("name").alias("name_caps"),
        F.length("name").alias("name_length"),
        parts.alias("name_parts"),
        F.get(parts, 1).alias("last_part"),
        F.regexp_replace("name", " +", " ").alias("name_clean"),
    )


def people_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment from each person's key hash."""
    people = read_table(spark, folder, "people", ["row_no"])
    return people.select("row_no", split_label(SPLIT_SEED, "row_no").alias("part"))


PEOPLE_KEYED_SPLIT_SQL = """
SELECT row_no, CASE WHEN ('0x' || substr(md5('142:' || CAST(row_no AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.8
                    THEN 'train' ELSE 'test' END AS part
FROM people
"""

SQL_CHECKED_REPORTS = [
    "mean_income_by_job", "department_averages_over_25", "job_frequency", "job_spellings_unified", "city_count_sql",
    "people_null_profile", "people_assets_exploded", "people_keyed_split",
]
ORDERED = {"job_frequency": True, "city_count_sql": True}


CAPITALIZED_NAMES_QUERY = """
SELECT row_no, name, capitalize_words(name) AS name_caps, title_words(trim(name)) AS name_title
FROM {view}
"""


def capitalized_names_sql(spark: SparkSession, folder: str, view: str = "people_names") -> DataFrame:
    """Word-capitalised names through SQL, calling the registered SQL word functions."""
    register_sql_functions(spark)
    read_table(spark, folder, "people", ["row_no", "name"]).createOrReplaceTempView(view)
    return spark.sql(CAPITALIZED_NAMES_QUERY.format(view=view))

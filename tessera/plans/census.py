"""Adult-census preparation: profiles of the raw rows and the cleaning job.

The raw rows come from a train file and a test file: every text value starts with a space,
missing values are the text '?', and test labels end in a dot. Cleaning runs in this order:
trim text, drop one trailing '.' from the label, drop rows with '?' in workclass, occupation
or native country, drop hand-picked rare classes, merge education levels, reorder, write CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import any_contains, contains_any_of, rare_value_filter, recode, strip_suffix, trim_strings
from tessera.operators.profiling import numeric_describe, token_profile, value_frequencies
from tessera.session import fresh_dir
from tessera.sources.csv import write_and_reread_csv, write_csv
from tessera.sources.tables import CENSUS_NUMERIC_COLUMNS, CENSUS_TEXT_COLUMNS, read_table

SENTINEL = "?"
SENTINEL_COLUMNS = ["workclass", "occupation", "native_country"]

# Rare classes removed by substring match (case-sensitive), per column.
RARE_CLASSES = {
    "workclass": ["never-worked", "without-pay"],
    "occupation": ["Armed-Forces"],
    "native_country": ["Holand-Netherlands"],
}

# Education levels merged into coarser groups; other levels keep their own name.
EDUCATION_GROUPS = {
    "Elementary-School": ["1st-4th", "5th-6th", "7th-8th"],
    "High-School": ["9th", "10th", "11th", "12th"],
    "Post-Graduate": ["Masters", "Doctorate"],
}

CLEAN_COLUMNS = [
    "workclass", "education", "education_merged", "marital_status", "occupation", "relationship", "race",
    "sex", "native_country", "age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
    "hours_per_week", "output",
]
CLEAN_DDL = (
    "workclass string, education string, education_merged string, marital_status string, occupation string, "
    "relationship string, race string, sex string, native_country string, age int, fnlwgt int, "
    "education_num int, capital_gain int, capital_loss int, hours_per_week int, output string"
)


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """Union the parts by column name, keeping every row."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalise(rows: DataFrame) -> DataFrame:
    """Trim every text column and unify train and test labels (drop one trailing '.')."""
    return trim_strings(rows).withColumn("output", strip_suffix("output", "."))


def has_sentinel() -> Column:
    """True when workclass, occupation or native country contains '?'."""
    return any_contains(SENTINEL_COLUMNS, SENTINEL)


def has_rare_class() -> Column:
    """True when a row carries one of the hand-picked rare classes."""
    return contains_any_of(RARE_CLASSES)


def clean_rows(parts: list[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Union the parts and apply every cleaning rule; columns in the published order, after those
    in ``keep``."""
    rows = normalise(union_parts(parts))
    kept = rows.where(~has_sentinel() & ~has_rare_class())
    return kept.withColumn("education_merged", recode("education", EDUCATION_GROUPS)).select(*keep, *CLEAN_COLUMNS)


def cleaning_funnel(parts: list[DataFrame]) -> DataFrame:
    """Rows left after each cleaning filter, all counted in one pass over the rows."""
    rows = normalise(union_parts(parts))
    no_sentinel = ~has_sentinel()
    counts = rows.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(no_sentinel).alias("no_sentinel"),
        F.count_if(no_sentinel & ~has_rare_class()).alias("no_rare_class"),
    )
    return counts.selectExpr(
        "stack(3, 1, 'all', `all`, 2, 'no_sentinel', no_sentinel, 3, 'no_rare_class', no_rare_class) "
        "AS (step_no, step, rows)"
    ).select(F.col("step_no").cast("int"), "step", F.col("rows").cast("bigint"))


def census_parts(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The files that make up the census rows. The table already holds them together, whatever
    their ``split`` is called, so it is read once and no row is left out."""
    return [read_table(spark, folder, "census_rows").drop("split")]


def clean_census(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean all rows, write them as CSV with a header to ``<out>/rows`` and the report of rows
    left after each filter to ``<out>/funnel`` (replacing what these hold; a fresh folder if
    ``out`` is not given), and return the cleaned rows read back with the declared schema."""
    parts = census_parts(spark, folder)
    out = out or fresh_dir(spark, "clean_census")
    write_csv(cleaning_funnel(parts), f"{out}/funnel", single_file=True, mode="overwrite")
    return write_and_reread_csv(clean_rows(parts), f"{out}/rows", CLEAN_DDL, mode="overwrite")


def census_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning step: all rows, without sentinels, without rare classes."""
    return cleaning_funnel(census_parts(spark, folder))


_NORMALISED_SQL = """
WITH n AS (
  SELECT trim(workclass, ' ') AS workclass, trim(education, ' ') AS education,
         trim(marital_status, ' ') AS marital_status, trim(occupation, ' ') AS occupation,
         trim(relationship, ' ') AS relationship, trim(race, ' ') AS race, trim(sex, ' ') AS sex,
         trim(native_country, ' ') AS native_country,
         regexp_replace(trim(output, ' '), '\\.$', '') AS output,
         age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week
  FROM census_rows
), f AS (
  SELECT *, contains(workclass, '?') OR contains(occupation, '?') OR contains(native_country, '?') AS sentinel,
         contains(workclass, 'never-worked') OR contains(workclass, 'without-pay')
         OR contains(occupation, 'Armed-Forces') OR contains(native_country, 'Holand-Netherlands') AS rare
  FROM n
)
"""

CLEAN_CENSUS_SQL = _NORMALISED_SQL + """
SELECT workclass, education,
       CASE WHEN education IN ('1st-4th', '5th-6th', '7th-8th') THEN 'Elementary-School'
            WHEN education IN ('9th', '10th', '11th', '12th') THEN 'High-School'
            WHEN education IN ('Masters', 'Doctorate') THEN 'Post-Graduate'
            ELSE education END AS education_merged,
       marital_status, occupation, relationship, race, sex, native_country,
       age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, output
FROM f WHERE NOT sentinel AND NOT rare
"""

CENSUS_CLEANING_FUNNEL_SQL = _NORMALISED_SQL + """
SELECT 1 AS step_no, 'all' AS step, COUNT(*) AS rows FROM f
UNION ALL SELECT 2, 'no_sentinel', COUNT(*) FROM f WHERE NOT sentinel
UNION ALL SELECT 3, 'no_rare_class', COUNT(*) FROM f WHERE NOT sentinel AND NOT rare
"""


def census_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every trimmed value of the nine categorical columns."""
    rows = trim_strings(read_table(spark, folder, "census_rows", CENSUS_TEXT_COLUMNS))
    return value_frequencies(rows, CENSUS_TEXT_COLUMNS)


CENSUS_CATEGORY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, trim({c}, ' ') AS value, COUNT(*) AS count FROM census_rows GROUP BY 2"
    for c in CENSUS_TEXT_COLUMNS
)


def census_sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, in table order: rows whose text contains '?'."""
    return token_profile(read_table(spark, folder, "census_rows"), SENTINEL)


CENSUS_SENTINEL_PROFILE_COLUMNS = [
    "split", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "output",
]
CENSUS_SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE contains(CAST({c} AS VARCHAR), '?')) AS rows_with_token, "
    f"COUNT(*) FILTER (WHERE contains(CAST({c} AS VARCHAR), '?')) > 0 AS has_token FROM census_rows"
    for c in CENSUS_SENTINEL_PROFILE_COLUMNS
)


def census_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Value combinations among rows with a missing workclass, occupation or country, most frequent first."""
    cols = ["workclass", "occupation", "native_country", "output"]
    rows = normalise(read_table(spark, folder, "census_rows", cols)).where(has_sentinel())
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")) \
        .orderBy(F.desc("count"), *[F.asc(c) for c in cols])


CENSUS_MISSING_PATTERNS_SQL = _NORMALISED_SQL + """
SELECT workclass, occupation, native_country, output, COUNT(*) AS count FROM f WHERE sentinel
GROUP BY 1, 2, 3, 4 ORDER BY count DESC, workclass, occupation, native_country, output
"""


def census_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the six numeric columns."""
    return numeric_describe(read_table(spark, folder, "census_rows", CENSUS_NUMERIC_COLUMNS), CENSUS_NUMERIC_COLUMNS)


CENSUS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value FROM census_rows"
    for c in CENSUS_NUMERIC_COLUMNS
)


def census_sums_by_workclass(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and exact integer sums of the numeric columns per trimmed workclass."""
    rows = read_table(spark, folder, "census_rows", ["workclass", *CENSUS_NUMERIC_COLUMNS])
    return rows.groupBy(F.trim("workclass").alias("workclass")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).cast("bigint")).alias(f"sum_{c}") for c in CENSUS_NUMERIC_COLUMNS],
    )


CENSUS_SUMS_BY_WORKCLASS_SQL = (
    "SELECT trim(workclass, ' ') AS workclass, COUNT(*) AS rows, "
    + ", ".join(f"CAST(SUM({c}) AS BIGINT) AS sum_{c}" for c in CENSUS_NUMERIC_COLUMNS)
    + " FROM census_rows GROUP BY 1"
)

RARE_PER_MILLION = 50


def census_rare_class_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows whose trimmed workclass, occupation or native country is carried by fewer
    than 50 rows per million input rows (at least one). All nine text columns that describe a
    person are returned trimmed."""
    rows = trim_strings(read_table(spark, folder, "census_rows"), CENSUS_TEXT_COLUMNS)
    return rare_value_filter(rows, SENTINEL_COLUMNS, per_million=RARE_PER_MILLION)


CENSUS_RARE_CLASS_CUTOFF_SQL = """
WITH t AS (
  SELECT split, age, trim(workclass, ' ') AS workclass, fnlwgt, trim(education, ' ') AS education,
         education_num, trim(marital_status, ' ') AS marital_status, trim(occupation, ' ') AS occupation,
         trim(relationship, ' ') AS relationship, trim(race, ' ') AS race, trim(sex, ' ') AS sex,
         capital_gain, capital_loss, hours_per_week,
         trim(native_country, ' ') AS native_country, trim(output, ' ') AS output
  FROM census_rows
), m AS (SELECT GREATEST(1.0, 50.0 * COUNT(*) / 1000000.0) AS min_count FROM t)
SELECT t.* FROM t, m
WHERE (SELECT COUNT(*) FROM t t2 WHERE t2.workclass = t.workclass) >= m.min_count
  AND (SELECT COUNT(*) FROM t t2 WHERE t2.occupation = t.occupation) >= m.min_count
  AND (SELECT COUNT(*) FROM t t2 WHERE t2.native_country = t.native_country) >= m.min_count
"""

SQL_CHECKED_REPORTS = [
    "clean_census", "census_cleaning_funnel", "census_category_profile", "census_sentinel_profile",
    "census_missing_patterns", "census_describe", "census_sums_by_workclass", "census_rare_class_cutoff",
]
ORDERED = {"census_missing_patterns": True}

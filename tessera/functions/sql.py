"""SQL-callable versions of the word functions, as session-scoped SQL functions.

The bodies are SQL expressions, so the optimizer inlines them into the calling query and
they run in generated code like any built-in; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_WORD_FUNCTIONS = {
    "capitalize_words": "concat(upper(substring(w, 1, 1)), substring(w, 2))",
    "title_words": "concat(upper(substring(w, 1, 1)), lower(substring(w, 2)))",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ``capitalize_words(s)``, ``title_words(s)``, ``decimal_comma(s)`` and
    ``day_first_ts(s)`` as temporary SQL functions; returns their names."""
    for name, body in _WORD_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
            f"RETURN array_join(transform(split(s, ' ', -1), w -> {body}), ' ')"
        )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decimal_comma(s STRING) RETURNS DECIMAL(18,2) "
        "RETURN try_cast(replace(trim(s), ',', '.') AS DECIMAL(18,2))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION day_first_ts(s STRING) RETURNS TIMESTAMP "
        "RETURN try_to_timestamp(trim(s), 'd.M.yyyy H:m')"
    )
    return [*_WORD_FUNCTIONS, "decimal_comma", "day_first_ts"]

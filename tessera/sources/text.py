"""Plain-text and delimited-text input.

Lines are separated by '\\n' only, so carriage returns or tabs inside a line stay in its
value, and blank lines are kept as empty values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (``value`` column), blank lines kept."""
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Write one column as UTF-8 text lines; each task writes its own file."""
    df.select(F.col(col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str) -> DataFrame:
    """Parse unquoted delimited lines with a header line into string columns of ``schema``.

    The header is dropped by position (the first line of each file), never by comparing
    content, so a data line that happens to equal the header survives. Quoting is off: a
    field is exactly the text between separators, and an empty field is null.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", "true").option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))

"""CSV input and output.

Writes are parallel (one file per task) unless a single file is asked for, and keep text
exactly as it is: the writer's default trimming of leading and trailing white space is
turned off, nulls are written as empty fields and empty strings as quoted empties, so a
write followed by a read with the same schema gives the same rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",",
             header: bool = True, infer: bool = True, empty_as_null: bool = True, **options: str) -> DataFrame:
    """Read delimited text. With ``schema`` the types are declared (no inference scan); without
    it ``infer`` decides between inferred types and all-string columns. Unparsable fields
    become null (PERMISSIVE mode).

    ``empty_as_null=False`` reads a quoted empty field (``""``, how the writer stores an empty
    string) as an empty string and only an unquoted empty field as null.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if not empty_as_null:
        # The reader maps a field equal to nullValue to null; unquoted empty fields are
        # replaced by nullValue first, quoted empties are not. A control character keeps the two apart.
        reader = reader.option("nullValue", "\u0000")
    for k, v in {**_EXACT_TEXT, **options}.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False,
              mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` to ``path`` as CSV. ``mode='overwrite'`` replaces an existing folder and is
    meant for folders the caller owns; ``single_file`` funnels the rows through one task and is
    meant for small results only."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("sep", sep).option("header", str(header).lower())
    for k, v in {**_EXACT_TEXT, **options}.items():
        writer = writer.option(k, v)
    writer.csv(path)


def write_and_reread_csv(df: DataFrame, path: str, schema: StructType | str, sep: str = ",",
                         mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as CSV with a header and return the rows read back with ``schema``, with line
    breaks, empty strings and nulls as they were. Such files are read whole, one to a task, so
    keep the partitions of ``df`` moderate."""
    write_csv(df, path, sep=sep, mode=mode)
    return read_csv(df.sparkSession, path, schema=schema, sep=sep, empty_as_null=False, multiLine="true")

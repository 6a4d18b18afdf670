"""Streaming sources: watched folders of files with a declared schema.

A streaming file source never infers a schema; the caller declares it, as a production job
must (inference would need a scan of files that have not arrived yet). ``glob`` restricts
the source to matching file names, which also lets one table file inside a shared folder be
streamed. ``max_files`` caps the files taken per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Files of a table that one micro-batch takes, so that a long table doesn't arrive in a single one.
FILES_PER_BATCH = 2000


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                glob: str | None = None, max_files: int | None = None, **options: str) -> DataFrame:
    """Stream the files arriving in ``folder`` with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Unbounded lines of the text files arriving in ``folder`` (one ``value`` column)."""
    return file_stream(spark, folder, "value string", fmt="text", glob=glob, max_files=max_files, lineSep="\n")


def table_stream(spark: SparkSession, folder: str, table: str, schema: StructType | str,
                 max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet table ``<folder>/<table>.parquet``, a single file or a folder of part
    files. A stream can't load a single file by its path, but it can load a pattern that only
    that path matches."""
    return file_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", schema, fmt="parquet", max_files=max_files)

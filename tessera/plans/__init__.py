"""Named reports. Each report is ``report(spark, data_folder) -> DataFrame`` and reads the
workload's Parquet tables from ``data_folder``; the building blocks they compose live in
``tessera.operators``, ``tessera.functions``, ``tessera.models`` and ``tessera.streaming``."""

"""Inputs and outputs: Parquet tables with declared schemas, CSV, text and delimited text,
JDBC range reads, and message-record codecs."""

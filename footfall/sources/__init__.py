"""Readers and writers: Parquet tables, delimited text, JDBC, staging and compaction."""

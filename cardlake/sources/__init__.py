"""Readers and writers: files (JSON, CSV, text, XML, Parquet), JDBC, HTTP pages and landed feeds."""

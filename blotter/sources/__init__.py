"""Readers and writers: HTTP pages, CSV, mail directories, Parquet tables and JDBC."""

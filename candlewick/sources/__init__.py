"""Readers and writers: landed tables, the topic, the Parquet lake and JDBC tables."""

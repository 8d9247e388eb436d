"""Readers and writers: JSON directory trees, Parquet datasets, the warehouse and JDBC databases."""

"""Declared raw schemas and the ways tables come in and go out: Parquet, CSV landing files,
JDBC databases and named tables or views."""

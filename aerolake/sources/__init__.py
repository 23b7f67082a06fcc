"""Readers and writers: landed Parquet tables, landed CSV deliveries, lake catalog, JDBC."""

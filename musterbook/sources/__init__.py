"""Readers and writers: raw tables, CSV files, published databases and JDBC."""

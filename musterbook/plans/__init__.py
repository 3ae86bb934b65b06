"""Batch jobs and reports.

A report is a function of ``(spark, data_dir)`` that returns a DataFrame. Each module has a matching
``*_sql`` module that computes the same results in DuckDB SQL, and the tests compare the two.
"""

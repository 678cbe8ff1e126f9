"""Pipelines, organised as one package per domain.

In each package, ``queries`` contains functions that take ``(spark, data_dir)``, ``job`` contains the end-to-end
job that writes results and reports, and ``sql`` contains DuckDB equivalents of the queries expressible in SQL.
"""

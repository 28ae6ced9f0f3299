"""Predefined plans that run each job and report on a folder of exported tables.

Each plan is a function that takes ``(spark, folder)`` and returns a DataFrame. The export is never
modified: plans that write use a new warehouse in the session's scratch space. Each module has a
matching ``*_sql`` module with equivalent DuckDB queries, and the tests compare their results.
"""

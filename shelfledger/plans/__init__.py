"""Batch jobs. Each takes a session and a source, and returns its result as a DataFrame.

Each ``x_sql`` module is a reference implementation of module ``x`` in plain DuckDB SQL. The tests
compare their results.
"""

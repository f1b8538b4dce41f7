"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Companion ``*_sql`` modules define the equivalent DuckDB SQL, which the tests use as a reference.
"""

"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

They bind the operators and jobs to the standard tables and default settings. Queries that write
output use the shared folder and return a scan of the written data. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

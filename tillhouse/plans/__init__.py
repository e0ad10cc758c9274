"""Predefined queries over a landing directory, each a function of `(spark, data_dir)`.

A plan reads the landing tables and runs an operator or job with the shop's default settings.
Plans that write output create a new store in the session's shared directory and return the stored
data. To persist results, call the job in `tillhouse.warehouse` or `tillhouse.streaming` with your
own store, or use the CLI.

Each `*_sql` module defines the equivalent queries in DuckDB SQL, and the tests compare the results.
"""

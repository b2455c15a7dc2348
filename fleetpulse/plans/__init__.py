"""Predefined queries over a directory of tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; optional arguments select the period
or devices. Queries that write use a temporary store and never modify `data_dir`. To persist the
tables, call the underlying job with your own store.

Most queries have an accompanying `.sql` file with an equivalent DuckDB statement.
"""

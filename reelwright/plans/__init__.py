"""Film jobs and reports, grouped by subject area.

An ``@entry_point`` takes ``(spark, data_dir)``, reads the source tables in that directory and
returns a flat table. Entry points that write tables also take a ``target`` location.
The other public functions are reusable DataFrame transformations.

The ``.sql`` files alongside the code are equivalent DuckDB queries that the tests compare against.
"""

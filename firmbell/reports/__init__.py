"""Read-only reports on the tables.

Each report takes ``(spark, source)``, returns a DataFrame and writes no tables. The source is either the data
directory or a ``Warehouse``, to query the tables as last written by the jobs.
"""

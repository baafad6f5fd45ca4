"""Entry points that write tables.

Each job takes ``(spark, data_dir, output_dir)``, reads its inputs as updated by previous runs on that output
directory, publishes its tables together, and returns its main result.
"""

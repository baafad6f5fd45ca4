"""Tables maintained incrementally from logs with Structured Streaming.

Each entry point takes ``(spark, data_dir, output_dir)``, processes the files that have arrived since its last run on
that output directory, and returns the table. Late rows are never dropped, and duplicates are counted once.
"""

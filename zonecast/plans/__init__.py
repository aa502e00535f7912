"""Predefined queries over an input directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that modify tables run against a new scratch warehouse in the shared checkpoint directory, so they
preview a job without changing existing data. To keep the results, run the job against a persistent warehouse.
"""

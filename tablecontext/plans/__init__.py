"""End-to-end jobs for a house-value prediction service.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Most also accept a ``store``
path, where they persist their results. Versions, deployments and merged labels in the store take precedence over
the input tables, so each job sees the output of earlier jobs. Without a store, results are written to a new
directory under ``spark.checkpoint.dir``. Most modules have a ``*_sql`` counterpart with equivalent DuckDB SQL.
"""

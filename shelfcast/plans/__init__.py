"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take `output_dir`. A rerun with the same directory reuses its completed
outputs. If it is omitted, they use a new directory under `spark.checkpoint.dir`.

Next to a job module, `<module>_sql.py` holds reference implementations in plain DuckDB SQL. The
tests compare the two.
"""

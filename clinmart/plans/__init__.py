"""Data pipeline jobs and reports.

Each takes a SparkSession and the directory containing its input tables, and returns a DataFrame. Jobs that
write data also take an `output` directory, which defaults to scratch space. The `*_sql` modules
provide DuckDB SQL reference implementations for many results, which the tests compare the jobs against.
"""

"""Predefined jobs and reports over a directory of input tables.

Each public function in this package takes a SparkSession and the data directory, and returns a
DataFrame. All other parameters are optional. Jobs that write output create a new lake under
``spark.checkpoint.dir`` and never modify their input.

Each ``NAME_sql`` module is a DuckDB SQL reference implementation of the ``NAME`` module, written
for clarity rather than scale. The tests compare their results.
"""

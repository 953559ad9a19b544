"""Predefined queries over a directory of input tables.

Every query takes a SparkSession and the input directory and returns a DataFrame. The input is
read-only: loads work on a copy of the warehouse, and all other writes go to the query's ``output``
directory, or to scratch space if none is given.

The ``*_sql`` modules implement the same queries in DuckDB SQL, as an independent cross-check.
"""

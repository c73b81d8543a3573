"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write data use their own scratch folder; the jobs in `orderloom.plans` take explicit output locations.
The accompanying `.sql` files compute the same results in plain DuckDB SQL, as an independent check.
"""

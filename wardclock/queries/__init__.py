"""Predefined queries over a folder of landed tables. Each takes (spark, folder) and returns a DataFrame.

Queries that write output use a temporary warehouse and return the written data. Each module has a
companion `*_sql` module with equivalent DuckDB SQL, used to verify the results independently.
"""

"""The named jobs, each a function of ``(spark, root)`` returning a DataFrame.

``*_sql.py`` modules hold the DuckDB SQL that states what the job of the same name
returns; tests run both and compare them row for row.
"""

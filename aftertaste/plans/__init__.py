"""Predefined jobs that run on a folder of tables (see :class:`aftertaste.sources.tables.Tables`).

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that publish
results also take an ``output_dir``; if it is omitted, they write to a scratch folder.

Each job module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL, which
are not designed to scale. The tests compare each job's output with its reference query.
"""

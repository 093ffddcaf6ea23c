"""Predefined queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

A query that runs a job writes its outputs to a new work folder on shared storage and reads them
back as its result. To keep the outputs, call the job in `plans` or `streaming` with your own paths.

Each module has a companion `*_sql` module with the equivalent DuckDB SQL, used by the tests.
"""

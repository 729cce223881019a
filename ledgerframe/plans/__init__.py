"""Jobs of the library: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

Modules group the jobs by domain. Next to each job with an exactly stated
result sits a DuckDB SQL constant (``*_SQL``) computing the same rows
independently; the test-suite runs both and compares them.
"""

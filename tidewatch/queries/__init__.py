"""Predefined queries, each a function that takes a SparkSession and a data directory.

Queries run the plans and jobs with their default settings. Any output is written to a temporary directory
that exists for the lifetime of the Spark application. Each module has a companion `<module>_sql` with
independent reference implementations in DuckDB SQL, which the tests use as expected results.
"""

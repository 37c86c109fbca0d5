"""The jobs and reports: each composes operators over the lending tables.

Every public report here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; sinks and gates are the only places that trigger Spark actions.
"""

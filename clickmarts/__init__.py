"""Clickstream ingestion, layered marts and reports for an e-commerce shop, as Spark jobs.

Runnable jobs live in ``clickmarts.jobs`` (and ``clickmarts.operator_jobs`` for
single building blocks); each takes a session and the folder of delivered
tables and returns a DataFrame.
"""

"""Translate search requests into Spark query plans.

A single request compiles to filter and score columns (``predicates``, ``scoring``). A table of requests
compiles to condition rows that are joined with the documents (``conditions``, ``request_table``).
"""

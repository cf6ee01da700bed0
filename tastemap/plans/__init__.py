"""Runnable jobs and reports over a folder of input tables.

Each function here takes a Spark session and the folder holding the input
tables (``weblog``, ``order_lines``, ``rating_lines``, ``user_factors``,
``item_factors``), reads what it needs with declared schemas, and returns the
result as a DataFrame.  Jobs that store tables write them below a fresh
folder in the session's shared checkpoint location.
"""

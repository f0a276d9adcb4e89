"""Entry points that run one analysis over a folder of store tables.

Each function takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``), reads what it needs with declared schemas and
returns the lazy result. Jobs that store tables write below the session's
shared folder (``spark.checkpoint.dir``).
"""

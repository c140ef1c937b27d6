"""One function per named query: ``(spark, data_dir)`` in, DataFrame out.

Each function reads the tables it needs from ``data_dir`` and calls the
operators.  Functions that describe a whole job also take an optional output
folder and write their results there.  Reference SQL for the queries, in the
DuckDB dialect over the same tables, sits beside this module in ``sql/``.
"""

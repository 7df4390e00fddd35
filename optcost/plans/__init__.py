"""Jobs and reports: the batch costing job, reports over costed sales, landing and loading runs.

Functions named like a report take already-built DataFrames; the
``*_run`` style entry points take ``(spark, tables_dir)`` and read the
stored tables of a dataset folder themselves.
"""

"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result. ``data_dir`` is any directory supported by
``sources.inputs.open_inputs``, and ``config`` overrides the audit parameters. Jobs that publish datasets also take
``out_dir``; if it is omitted, output is kept under ``spark.checkpoint.dir`` for the lifetime of the application.

The ``sql`` directory holds reference SQL queries that the tests compare job results against.
"""

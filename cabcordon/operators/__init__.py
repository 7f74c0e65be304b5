"""Audit transformations: DataFrame-to-DataFrame functions that can be chained with ``DataFrame.transform``.

Parameter names indicate the expected input: ``trips`` are trips in the unified schema, ``metrics`` are trips with
duration and speed, ``clean`` are metrics that passed the ghost trip rules, and ``zone`` holds ``locationid`` values.
"""

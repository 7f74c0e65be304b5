"""Structured Streaming versions of the audit steps, which update results incrementally as files land.

The ``sql`` directory contains reference queries that the tests compare the final streaming results against.
"""

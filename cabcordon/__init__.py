"""Taxi trip analytics and road-pricing audits on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations, ``sources``
reads and writes files, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

from cabcordon.config import AuditConfig, GhostLimits

__all__ = ["AuditConfig", "GhostLimits"]

"""fleetwatch: fleet-health analytics on Spark.

Captured probe output from workstations that mount shared storage is parsed,
reconciled with an inventory and folded into failure episodes, outages and a
per-host snapshot.  Reports, alert routing, digests, retention and TSV exports
are DataFrame jobs, so the same code serves a fleet of any size.

Every function takes DataFrames (or a store root) and explicit parameters such
as ``as_of``; nothing reads the wall clock or a fixed data folder.
"""

__all__ = ["schemas", "session"]

"""Web-traffic analytics on Spark.

Turns logged page-tracker and badge requests into a validated visit log and
computes page-view (PV) and unique-visitor (UV) counters, dashboard reports,
repository badges and log retention from it, as DataFrame jobs that compose
with ``DataFrame.transform`` and as Structured Streaming jobs.

UV is always the number of distinct client addresses (``ip``); the visitor id
is stored but never counted.
"""

__all__ = ["schema", "session"]

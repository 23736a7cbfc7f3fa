"""Transit delay analytics on Spark.

Decodes delay event messages and delay-log rows, enriches them with hourly
weather, an event calendar and a station watch list, scores every event
against its route's rolling normal (keeping anomalies out of the baseline),
and reports where, when and under which conditions unusual delays happen.
Batch jobs are lazy DataFrame plans; the streaming jobs run the same
operators under Structured Streaming.
"""

__all__ = ["config", "schemas"]

"""logscope: log analytics on Spark.

Application log files land in an object store and are announced by HTTP
notices and storage events. logscope reads them, splits them into lines,
sets malformed input aside with a reason, counts lines and warning or error
lines per application in event-time windows, and turns windows over a
threshold into alert e-mail rows. Every job is a plain DataFrame
transformation, so the same code serves batch tables and streams.

Layout:

- ``functions``: column expressions (key naming, line rules, JSON, alerts).
- ``sources``: readers for the stored tables and the validated inputs built
  from them (current objects, accepted notices, decoded statistics).
- ``operators``: DataFrame-to-DataFrame building blocks (line parsing,
  window statistics, as-of lookup, arrival watermarks, reports).
- ``plans``: whole batch jobs over a folder of tables.
- ``streaming``: Structured Streaming jobs with checkpoints and idempotent
  sinks.
"""

from logscope.config import AlertSettings, StatsSettings, COMPAT, STANDARD

__all__ = ["AlertSettings", "StatsSettings", "COMPAT", "STANDARD"]

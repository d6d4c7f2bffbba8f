"""Spark analytics for event ticketing data and the telemetry of the services behind it.

Subpackages:

- ``sources``: typed table scans, schema checks, metric sample and alert decoders, sinks.
- ``functions``: column-expression helpers shared by the operators.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (loads, data quality, seat
  inventory, demand forecast, time-series evaluation, alert rules, triage).
- ``plans``: named jobs that read a data folder and compose the operators.
- ``streaming``: Structured Streaming forms of the continuous jobs.
"""

__all__ = ["session"]

"""tallyworks: word counts, event-time windows, reservations and exports on Spark.

Sub-packages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` and ``sinks`` (reading and writing), ``streaming``
(Structured Streaming jobs) and ``plans`` (ready jobs over stored tables).
"""

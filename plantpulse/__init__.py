"""plantpulse: plant telemetry ingest, table upkeep and time-in-state reports on Spark.

Sensor ("tag") readings land every ingest cycle; the library stores them with a
record id, keeps the monthly waste figures and the sensor master current, and
reports per day how many minutes each sensor spent in each health status and
above its alarm limit.  Everything is expressed with the DataFrame, SQL and
Structured Streaming APIs so that Catalyst plans the work and it scales out.
"""

__all__ = ["schemas"]

"""fleetlake: vehicle and roadside telemetry on Spark.

Streams five JSON feeds (vehicle, GPS, traffic camera, weather, emergency) from a message
log, decodes them against fixed schemas, lands them as checkpointed Parquet tables and
registers them for SQL; splits wide readings into keyed feed messages; and rebuilds journeys
(event times, positions, arrival) for whole fleets.  Everything is built from DataFrame
operations that Catalyst plans and the executors run.
"""

__version__ = "0.1.0"

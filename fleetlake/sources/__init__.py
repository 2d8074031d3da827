"""Sources and sinks: the message log, the landed Parquet lake and its catalog."""

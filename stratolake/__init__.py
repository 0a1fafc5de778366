"""stratolake: a Spark-native medallion lake for hourly forecast time series.

Packed forecast payloads are expanded into hourly rows, landed as Bronze,
conformed and deduplicated into Silver, and published as a Gold star schema
(location and date dimensions, an hourly fact and a daily summary), with
data-quality checks, analytics, incremental maintenance and streaming jobs
built from Spark's own DataFrame operators.
"""

__version__ = "0.1.0"

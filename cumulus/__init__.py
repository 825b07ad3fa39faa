"""cumulus: hourly weather series on Spark.

Flattens forecast-service payloads into an append-only raw log, keeps the
latest version of every station-hour in a staging table, rolls hours up to
UTC days, labels and summarises days, fits a per-station trend forecast and
gates every step with data-quality checks.  Every operator is a
``DataFrame -> DataFrame`` function over many stations at once.
"""

__version__ = "0.1.0"

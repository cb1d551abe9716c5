"""Weather-station analytics on Spark.

Readings of temperature and precipitation, a station register and regional
station lists go in; yearly extremes, threshold counts, daily and monthly
statistics, regional means and anomalies, kernel-regression forecasts,
line-level ingestion of delivered files, table maintenance and streaming
jobs come out.  Every job is a plain function from DataFrames to DataFrames
built from Spark's own expressions, so Catalyst plans it and Tungsten runs it.
"""

__version__ = "0.1.0"

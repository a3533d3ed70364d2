"""playlens: Spark DataFrame operators for player tracking, play-by-play and survey analytics.

Every operator takes and returns Spark DataFrames (or Columns) and leaves the physical plan
to Catalyst: filters reach the Parquet scan, aggregates run partially before each shuffle,
and nothing collects fact rows on the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

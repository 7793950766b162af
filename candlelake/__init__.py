"""candlelake: a Spark-native engine for daily exchange-candle data.

It turns landed exchange responses (24-hour ticker snapshots and klines
bodies) into a date-partitioned candle lake, keeps a deduplicated daily fact
up to date incrementally, answers the dashboard questions (volume, price,
trade counts, market share) and runs the data checks, calendars, reshaping
and reconciliation jobs that go with them, all with the DataFrame API.
"""

__version__ = "0.1.0"

"""eventide: Spark-native jobs for event data.

Live leaderboards, event-time window statistics with explicit late-data
handling, change-data-capture processing, dashboard sales metrics,
data-quality audits, point-in-time feature retrieval with forecast
training and backtesting, and contextual-bandit recommendation with
offline policy evaluation.  Every job is a plain function from
DataFrames to a DataFrame, so the same code serves batch tables and
streams.
"""

__version__ = "0.1.0"

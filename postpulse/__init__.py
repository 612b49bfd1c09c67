"""postpulse: Spark-native analytics for streams and tables of short social posts.

The library parses feed envelopes and relayed post lines, filters posts by keyword
rules, cleans post text, scores and labels sentiment against a lexicon table, counts
hashtags per event-time minute, and builds the reports of a live dashboard. Every
transform takes and returns DataFrames so the same code runs in batch and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"

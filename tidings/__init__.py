"""tidings: opinion tracking over short public posts, built on Spark DataFrames.

Posts are cleaned, given one topic and one region from caller-supplied
dictionaries, scored against a sentiment lexicon and bucketed into a polarity
of -1, 0 or +1.  Running means by topic, and by region and topic, feed
leaders, timelines, payloads and dashboard reads.  The same column
expressions serve batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"

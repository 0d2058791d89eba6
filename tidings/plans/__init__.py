"""Query plans: each function takes a session and a data set folder and returns a DataFrame.

These are the jobs a data team runs: per-post views, national and regional
sentiment, feed and relay jobs, dashboard reads, timelines and streams.
"""

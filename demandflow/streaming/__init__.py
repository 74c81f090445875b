"""Structured Streaming versions of the demand jobs.

Feeds are read as file streams (a folder new Parquet files land in).  No
watermark is set: late forecast rows must count whatever their publication
time, and the state is keyed by item code (and month), so it is bounded by
the number of codes rather than by time.  Each job keeps its checkpoint in a
work folder; restarting with the same folder resumes from the last processed
input and counts each row once.
"""

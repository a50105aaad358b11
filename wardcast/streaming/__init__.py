"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and its storage locations and returns the running
query. A companion function taking ``(spark, data_dir)`` replays a table from the data directory through
the job and returns the stored output. Its ``runs`` argument sets how many times the job is started
from its checkpoint during the replay, and does not affect the result.
"""

"""Streaming jobs.

Each `keep_*` function incrementally updates warehouse tables from a streaming DataFrame. It
processes the available data and returns, or keeps running with a trigger such as `every="1 minute"`.
Progress is checkpointed in the warehouse and writes are keyed by batch id, so a restart neither
loses nor duplicates rows. Each `stream_*` function replays a stored source through one of these jobs.
"""

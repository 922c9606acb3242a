"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, because late data must never be dropped. Each job stores its checkpoint
in its own folder and tags every write with the batch ID, so a batch that is replayed after a
restart is applied exactly once.
"""

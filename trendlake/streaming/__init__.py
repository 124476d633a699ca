"""Structured Streaming jobs that update tables as files and notifications arrive.

Each job takes a stream and returns a configured writer, which a :class:`runner.Checkpoint` runs.
No job uses a watermark, because corrections can arrive months late and must still be applied. All
sinks are idempotent when a batch is replayed, so a job can be stopped safely at any time.
"""

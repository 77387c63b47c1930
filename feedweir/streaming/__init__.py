"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a root directory for its tables and checkpoint. It
processes the available data and returns, or keeps running with ``every="1 minute"``. Restarting in
the same directory resumes from the checkpoint, and writes are idempotent if a batch is replayed.

Jobs never drop late data, so they set no watermark. Results do not depend on arrival order or
micro-batch boundaries.
"""

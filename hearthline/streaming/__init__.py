"""Structured Streaming jobs that update stored tables incrementally.

No stream uses a watermark, so late rows are never dropped and results do not depend on arrival
order or micro-batch boundaries. Each stream resumes from the checkpoint in its output folder with
exactly-once semantics.
"""

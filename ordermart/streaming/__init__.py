"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each call processes the data that arrived since the last call with the same ``target``, then stops and returns the
updated table. The result is independent of batch boundaries, arrival order and restarts. No job sets a watermark,
because rows can arrive months late and must still be counted.
"""

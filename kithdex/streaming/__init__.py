"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows may be late, duplicated or out of order. Each job's table matches the batch result over all
input so far, regardless of micro-batch boundaries or restarts.
"""

"""Streaming jobs that incrementally update tables as files arrive.

Records can arrive months late and must never be dropped. A watermark would drop them, and without
one the executors' state store would grow unbounded. These jobs therefore keep their state in the
tables they maintain, and apply every micro-batch to each table exactly once.
"""

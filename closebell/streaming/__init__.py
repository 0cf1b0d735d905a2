"""Structured Streaming jobs over tables that continuously receive new files.

No job sets a watermark, because late data must never be dropped. Each job stores its checkpoint
in its ``workdir`` and resumes from it on restart.

A micro-batch only adds files and writes only what it changes. Mutable tables are stored as change
logs, and each job's ``read_`` function merges them on read, even while the job is running.
"""

"""Structured Streaming jobs.

These jobs do not use watermarks, because dropping a late change would permanently corrupt a replica.
Functions that take `(spark, data_dir)` replay the datasets in that directory through the streaming job.
"""

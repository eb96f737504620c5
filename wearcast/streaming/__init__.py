"""Structured Streaming jobs that incrementally update tables as files arrive.

Readings and retries can arrive weeks late and must still be processed, so no watermark is safe,
and without one the state store grows unbounded. These jobs persist their state in the output table
instead and read back only the data relevant to each micro-batch.
"""

"""Structured Streaming jobs over the raw event stream and landing files.

Cross-batch deduplication keeps the current survivor of every
``(datehour, id)`` in Spark's state store; sinks are written by
``foreachBatch`` as upserts of the touched hour partitions, so a replayed
micro-batch rewrites the same rows and nothing is counted twice.
"""

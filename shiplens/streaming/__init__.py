"""Structured Streaming jobs.

Each job reads its source as a stream and writes through ``foreachBatch`` into tables
partitioned by micro-batch id.  A replayed batch (after a stop or a lost executor) rewrites
only its own partition, so output is exactly once; the source offsets and any aggregation
state live in the query's checkpoint folder.
"""

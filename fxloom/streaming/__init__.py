"""Structured Streaming jobs over the live rate topic.

Every job keeps a checkpoint and writes through ``foreachBatch`` into tables
partitioned by micro-batch id, overwriting that batch's partition. A batch that
is replayed after a failure therefore replaces its own earlier output instead
of adding to it, so restarts neither lose nor repeat records.
"""

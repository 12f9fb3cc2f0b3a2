"""Structured Streaming jobs: continuous file landing, message landing and periodic merges.

Every job reads new input only (offsets live in its checkpoint), runs the same transforms as the
batch jobs inside ``foreachBatch``, and writes each micro-batch under a folder named by its batch
id, so a batch replayed after a failure replaces its own output instead of adding a copy.
A trigger with no new input runs no batch; a batch whose rows are all filtered out writes nothing.
"""

"""Structured Streaming jobs: incremental chunking, change detection, listings.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended. Sinks write each micro-batch to a
folder named by its batch id, overwriting only that folder, so a batch that
is replayed after a failure replaces its own earlier partial output instead
of adding a second copy.
"""

"""Incremental versions of the jobs on Structured Streaming.

Each job reads new files of a source folder as a stream, keeps its progress
in a checkpoint location (so a stopped job resumes where it stopped), and
writes through ``foreachBatch`` with merges that are idempotent, so a
micro-batch replayed after a failure changes nothing.
"""

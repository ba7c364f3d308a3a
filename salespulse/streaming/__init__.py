"""Structured Streaming versions of the report's jobs.

Each job reads a table as a stream of files, keeps exact state across
micro-batches in the checkpoint, and writes its changes to a changelog sink
(see :mod:`salespulse.streaming.sinks`): the current result is the newest
change per key. A stopped job restarts from its checkpoint; a micro-batch
replayed after a failure writes the same rows again, which the changelog
reader collapses, so no input row is ever counted twice.
"""

"""Continuous jobs over arriving monthly files.

Each job reads a folder of landed files as a file stream (one file per
micro-batch, in arrival order), keeps its progress in a checkpoint under the
shared folder, and writes through ``foreachBatch`` sinks that give the same
table when a batch is replayed after a failure.
"""

"""Structured Streaming jobs over landing folders of delivered files.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to a folder named after the batch id with overwrite, so a batch
replayed after a failure replaces its own output: no row is lost or doubled.
"""

"""Structured Streaming jobs over arriving batches, requests and IDX files.

Every job reads its table as a file stream with a declared schema, keeps
its progress in a checkpoint folder and writes append-only Parquet tables.
A job can be stopped at any point and started again on the same
checkpoint and output folders: nothing already written is written again.
"""

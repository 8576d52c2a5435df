"""Structured Streaming forms of the audits, and incremental loaders.

Every job reads its fact table as a file stream with a declared schema,
joins static rule and dimension tables, drops repeated ids with
``dropDuplicatesWithinWatermark`` (state is kept only for the watermark
delay, not forever), and writes through a sink that is exactly-once with
its checkpoint. Rerunning a job on the same ``state_dir`` resumes where it
stopped: files already processed are not read again, and no row is written
twice or lost.
"""

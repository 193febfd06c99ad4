"""Incremental jobs over the review feed and the search log (Structured Streaming).

Sources are folders that receive new Parquet files; every query keeps its
progress and state in a checkpoint folder, so a stopped job resumes from its
last committed batch without losing or double-counting rows. Sinks are
upserts into stored tables, which makes replaying a batch harmless.
"""

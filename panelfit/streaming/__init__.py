"""Streaming jobs that keep tables up to date as sales changes, chain reports and sampler output arrive.

Each job takes a streaming DataFrame and an output folder, and returns the started query. The checkpoint is
stored in that folder, so a restarted job resumes where it stopped. Late data is always accepted, so the jobs have
no watermark and their state grows with the number of distinct keys. Each micro-batch adds one Parquet folder to
each output table; run ``runner.compact_outputs`` periodically to limit the number that readers must open.
"""

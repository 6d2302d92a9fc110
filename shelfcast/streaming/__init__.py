"""Structured Streaming jobs that keep tables up to date as feed files arrive.

Corrections can arrive arbitrarily late, so no watermark could safely evict streaming state. The
jobs store their state in saved tables instead and upsert each micro-batch into them. Every step is
either idempotent or committed with the batch ID, so a restarted job neither loses nor duplicates
rows.

Each job takes `output_dir` (the location of its tables and checkpoint), `files_per_batch` and
`interval`. Without a trigger interval, it processes the available files and returns its table. With
one, such as "1 minute", it keeps running.
"""

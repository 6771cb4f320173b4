"""Structured Streaming versions of the per-serial, per-invoice and per-day jobs.

Each stream keeps its aggregation state in Spark's state store under a
checkpoint folder, and writes every micro-batch's updated rows to a folder
named by the batch id. A batch replayed after a restart overwrites its own
folder, so the sink is exactly-once, and the current table is the newest
row of each key across batch folders.
"""

"""Incremental ingestion with Structured Streaming.

Exports are read as file streams. Progress is kept in checkpoints under the
shared folder, so a stopped stream restarts where it left off; every sink is
either Spark's exactly-once file sink or an idempotent merge, so a replayed
micro-batch never loses or repeats a row.
"""

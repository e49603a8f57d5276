"""Structured Streaming versions of the jobs: checkpointed state that survives restarts,
state readable as tables, watermarked joins and a streaming stream-table join."""

"""Batch pipelines that write the chain tables: follow, history, backfill, compaction."""

"""Readers and writers: raw event shards, landed batches, star tables, exports."""

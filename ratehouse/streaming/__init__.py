"""Streaming jobs that incrementally update warehouse tables as files and records arrive.

Revisions can arrive years late and must still be applied, so no watermark could safely evict
streaming state. State is therefore kept in the warehouse tables, where each batch rewrites only the
affected partitions. Each table records its last committed batch, giving exactly-once semantics
across restarts.
"""

"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive days or weeks late and must still be counted, so a watermark could never safely
evict per-event state. That state is stored in date-partitioned tables instead, and a micro-batch
reads and rewrites only the affected partitions. Retrying the last batch is idempotent in every job.
"""

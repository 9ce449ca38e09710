"""Structured Streaming jobs: raw rows as they arrive, with checkpoints.

All sinks are idempotent per micro-batch (file sinks with a commit log, or
``foreachBatch`` writers that replace exactly the partitions a batch owns),
so a query stopped at any point and restarted from its checkpoint gives the
same final tables, with nothing lost and nothing counted twice.
"""

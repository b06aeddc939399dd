"""Streaming jobs that incrementally update warehouse tables.

Rows may arrive days late and none may be dropped, so no stream has a watermark. Each micro-batch is merged into
stored tables or keyed state so that the result is independent of batch boundaries and arrival order.
"""

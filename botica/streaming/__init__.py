"""Structured Streaming versions of pricing, totals, credit, imports and the audit log.

Every stream reuses the batch operators on each micro-batch and ends with the
same result as the batch job. Progress lives in a checkpoint folder; outputs
are either exactly-once file sinks or tables written per micro-batch under
their batch id, so a replayed batch overwrites its own output instead of
adding to it.
"""

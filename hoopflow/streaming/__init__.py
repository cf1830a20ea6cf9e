"""Structured Streaming jobs over the event topic and the landed lines.

Every job is a ``foreachBatch`` sink whose writes are keyed by the batch id,
so replaying a batch after a failure overwrites exactly what the failed
attempt wrote; together with the query checkpoint this lands every message
exactly once.  Results do not depend on how the input splits into
micro-batches.
"""

"""Structured Streaming jobs that keep results current as change events arrive.

Every job reads a change feed as a file stream, drops redelivered events by
``event_id``, and never drops an event for being late: there is no
watermark, because a line may join an old order at any time. State therefore
grows with the number of keys; use the RocksDB state store provider
(``velomart.session.RECOMMENDED_CONF``). Each micro-batch's output is written
under ``batch_id=N`` with overwrite, so a retried batch replaces its own
output, and the checkpoint lets a stopped job resume with the same result.
"""

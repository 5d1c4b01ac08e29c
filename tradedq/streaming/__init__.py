"""Structured Streaming jobs over the booking feed.

Bookings arrive as files in a landing folder and are read as a stream with the declared
all-text schema. Keyed results (latest trade versions, per-trade rule counts, exposure per
counterparty, gaps per day) are kept in Spark's state store and emitted in update mode;
``foreachBatch`` writes each micro-batch's updated keys to its own ``batch=<id>`` folder,
overwriting it on a replay, so a restart from the checkpoint neither loses nor doubles
rows. Readers take the newest version of every key.
"""

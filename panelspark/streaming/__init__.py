"""Tables maintained incrementally from file streams.

Feeds contain duplicates and arbitrarily late data that must not be dropped, so no watermark could safely evict rows
from Spark's state store. State is kept in stored tables instead, and each micro-batch writes only new or changed rows.
Merges are idempotent and order-independent, so replaying a batch after a restart has no effect.
"""

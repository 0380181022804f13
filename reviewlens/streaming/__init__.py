"""Structured Streaming versions of the jobs.

Reviews (or shard lines) are read as a file stream. Aggregating jobs keep their
per business-year sums in Spark's state store (update mode, no watermark, so no
row is ever dropped for lateness) and publish them through ``foreachBatch`` into
tables by year (see ``tables``). Restarts resume from the checkpoint folder:
offsets and state are committed per micro-batch, and every write of a batch
replaces that batch's own output, so a retried batch neither loses nor doubles
rows.
"""

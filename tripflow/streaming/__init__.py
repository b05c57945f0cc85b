"""Structured Streaming versions of the batch jobs.

Streams reuse the batch operators. Stateful results are kept either in
Spark's state store (streaming aggregations without a watermark, so late
rows are never dropped) or in warehouse tables merged per micro-batch inside
``foreachBatch``, which is idempotent under replay because every batch writes
to a folder named after its batch id.
"""

"""Structured Streaming versions of the ingest and layer jobs.

Every job reads its input as a stream, processes each micro-batch with the
same batch transforms as the batch jobs (``foreachBatch``), and writes each
micro-batch's results into a split named after the batch id, with
overwrite. Spark's checkpoint records which input was taken in which batch
and replays an unfinished batch after a restart with the same input; the
replay rewrites the same split, so nothing is lost or written twice.
"""

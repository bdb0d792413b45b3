"""Structured Streaming versions of the ingest and running-total jobs.

Every job reads files as they arrive in a landing folder, with a declared schema, and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left off:

* append-only results use the file sink, whose commit log makes each file part of the
  output exactly once;
* running aggregates use update mode and write each micro-batch's changed rows to
  ``<folder>/batch_id=<n>``, replacing that folder if the batch is replayed; the current
  result is the latest row per key (:func:`latest_rows`).
"""

"""Structured Streaming versions of the ingest and the per-key facts.

Ingest streams write with Spark's file sink, whose commit log makes each
micro-batch land exactly once across restarts.  Stateful streams keep their
per-key state in the state store (checkpointed with the query) and publish
updated keys to an upsert log: each micro-batch's updated rows are written to
their own ``batch=<id>`` folder with overwrite, so a replayed batch rewrites
the same folder, and the current table is the newest row per key.
"""

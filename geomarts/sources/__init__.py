"""Readers and writers at the edges: raw feeds, the town list, the event store."""

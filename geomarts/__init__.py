"""Geo-analytics over social-network events, built on Spark DataFrames.

The package loads delivered event feeds into a date-partitioned event store,
assigns events to their nearest town, and builds user, zone and
friend-recommendation marts.  Every step is a ``DataFrame -> DataFrame``
function made of Spark built-ins, so Catalyst plans the whole chain and the
same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

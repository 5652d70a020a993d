"""Nearest-town assignment, geocoded messages and local time.

The surface of the Earth is cut into cells of one degree.  For each cell a
small table lists the towns that can be nearest to some point in it; events
join that table on their cell and compare a handful of towns exactly.  The
method is the same for any number of towns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.calendar import effective_ts
from geomarts.functions.geo import haversine_km, is_located, local_time
from geomarts.schemas import GEOCODED_COLUMNS

# Half the diagonal of a one-degree cell, in radians, with room for rounding.
CELL_RADIUS = np.radians(np.sqrt(0.5)) + 1e-9
BROADCAST_BYTES = 256 << 20
_CELLS_AT_ONCE = 1 << 22


class TownList:
    """The towns with usable centres, and the towns that can be nearest in each cell.

    A town qualifies for a cell if it is no farther from the cell's centre than the
    nearest town plus twice the cell's radius; no other town can be nearest anywhere in the cell.
    The list of towns is read to the driver once; the table has a row for each of the 64,800 cells.
    """

    def __init__(self, zones: DataFrame):
        usable = zones.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        towns = usable.select("city", "lat", "lon", "timezone").toArrow().combine_chunks()
        self.empty = not len(towns)
        at = _unit(towns["lat"].to_numpy().astype(float), towns["lon"].to_numpy().astype(float))
        cells = np.arange(180 * 360 if len(towns) else 0)
        step = max(1, _CELLS_AT_ONCE // max(1, len(towns)))
        found = [_candidates(cells[i : i + step], at) for i in range(0, len(cells), step)]
        cell = np.concatenate([np.zeros(0, int), *(c for c, _ in found)])
        town = np.concatenate([np.zeros(0, int), *(t for _, t in found)])
        rows = pa.StructArray.from_arrays(
            [towns[n].combine_chunks().take(pa.array(town)) for n in towns.column_names], towns.column_names
        )
        starts = pa.array(np.searchsorted(cell, np.arange(len(cells) + 1)).astype(np.int32))
        table = pa.table({"_cell": pa.array(cells.astype(np.int32)), "_towns": pa.ListArray.from_arrays(starts, rows)})
        schema = "_cell int, _towns array<struct<city:string,lat:double,lon:double,timezone:string>>"
        cells_table = zones.sparkSession.createDataFrame(table, schema)
        self.cells = F.broadcast(cells_table) if table.nbytes <= BROADCAST_BYTES else cells_table


def _unit(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, l = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)])


def _candidates(cells: np.ndarray, towns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of cell and town where the town can be nearest."""
    angle = np.arccos(np.clip(_unit(cells // 360 - 89.5, cells % 360 - 179.5) @ towns.T, -1, 1))
    cell, town = np.nonzero(angle <= angle.min(axis=1, keepdims=True) + 2 * CELL_RADIUS)
    return cells[cell], town


def _cell(lat: str, lon: str) -> Column:
    """The number of a located position's cell; the poles' and date line's far edges belong to the last cells."""
    row, column = F.floor(F.col(lat)) + 90, F.floor(F.col(lon)) + 180
    return (F.least(row, F.lit(179)) * 360 + F.least(column, F.lit(359))).cast("int")


def nearest_zone(flat: DataFrame, zones: DataFrame | TownList) -> DataFrame:
    """Flat events with the nearest town (``city``), its ``timezone`` and ``distance_km``.

    Distances that agree to the micrometre count as equal; the smaller name in binary order wins then.
    Unlocated rows keep their place with NULL town and distance.  One row per
    input row; the result does not depend on partitioning or order.
    """
    towns = zones if isinstance(zones, TownList) else TownList(zones)
    cols = flat.columns
    placed = flat.withColumn("_cell", F.when(is_located(), _cell("lat", "lon")))
    measured = F.transform(
        "_towns", lambda z: F.struct(haversine_km("lat", "lon", z["lat"], z["lon"]).alias("km"), z["city"], z["timezone"])
    )
    ranked = F.transform(
        measured, lambda z: F.struct(F.round(z["km"], 9).alias("rank"), z["city"], z["km"], z["timezone"])
    )
    best = F.array_min(ranked)
    found = placed.join(towns.cells, "_cell", "left").select(*cols, best.alias("_best"))
    return found.select(
        *cols,
        F.col("_best.city").alias("city"),
        F.col("_best.km").alias("distance_km"),
        F.col("_best.timezone").alias("timezone"),
    )


def geocoded_messages(nearest: DataFrame) -> DataFrame:
    """Located messages of known senders with their town and effective time.

    ``effective_ts`` is the event time or, when unknown, midnight of the
    delivery day.  Event order sorts a user's rows by effective_ts,
    message_id, date, lat, lon (NULLs first).  ``timezone`` is kept for
    local-time columns downstream.
    """
    return nearest.where(
        (F.col("event_type") == "message") & F.col("user_id").isNotNull() & F.col("city").isNotNull()
    ).select(*[c if c != "effective_ts" else effective_ts().alias(c) for c in GEOCODED_COLUMNS], "timezone")


def geocode_messages(flat: DataFrame, zones) -> DataFrame:
    """Geocoded messages straight from flat events.

    Rows are narrowed to located messages of known senders before the town is
    assigned; each of them gets a town if there is any.
    """
    town_list = zones if isinstance(zones, TownList) else TownList(zones)
    msgs = flat.where(
        (F.col("event_type") == "message") & F.col("user_id").isNotNull() & is_located()
    )
    near = nearest_zone(msgs, town_list)
    if town_list.empty:
        near = near.where(F.lit(False))
    return near.select(
        *[c if c != "effective_ts" else effective_ts().alias(c) for c in GEOCODED_COLUMNS], "timezone"
    )


def message_local_time(geocoded: DataFrame) -> DataFrame:
    """Each timed geocoded message with its send time as local wall-clock time."""
    return geocoded.where(F.col("event_ts").isNotNull()).select(
        "user_id",
        "message_id",
        "date",
        "city",
        "event_ts",
        "timezone",
        local_time("event_ts", "timezone").alias("local_time"),
    )

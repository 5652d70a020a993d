"""Which deliveries a stored table holds, kept next to it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entry:
    """A delivery of a day, the run that applied it, and a note of the table's own."""

    run: int
    day: dt.date
    delivery: str
    note: str


class Manifest:
    """The deliveries applied to a table, one entry per delivery of a day.

    A run adds its entries as one small file when all its tables are written, so a stopped run leaves none.
    """

    SCHEMA = "run int, day date, delivery string, note string"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").json(folder)
        held = spark.read.schema(self.SCHEMA).json(folder).collect()
        self.entries = sorted((Entry(*row) for row in held), key=lambda entry: entry.run)

    @property
    def runs(self) -> int:
        """How many runs are complete."""
        return self.entries[-1].run + 1 if self.entries else 0

    def add(self, entries: list[Entry]) -> None:
        rows = [(e.run, e.day, e.delivery, e.note) for e in entries]
        self._spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").json(self._folder)
        self.entries += entries

    def held(self) -> dict[dt.date, Entry]:
        """The newest entry of each day."""
        return {entry.day: entry for entry in self.entries}

    def has(self, day: dt.date, delivery: str) -> bool:
        return any((e.day, e.delivery) == (day, delivery) for e in self.entries)


def daily_deliveries(rows: DataFrame) -> dict[dt.date, str]:
    """A name for each day's rows that changes with any of them, whatever their order; one entry per calendar day."""
    digest = F.xxhash64(*[c for c in rows.columns if c != "date"])
    found = (
        rows.where("date IS NOT NULL")
        .select("date", digest.alias("digest"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("digest").alias("x"), F.sum(F.pmod("digest", F.lit(1 << 31))).alias("s"))
    )
    return {r["date"]: f"{r['n']:x}-{r['x'] % (1 << 64):x}-{r['s']:x}" for r in found.orderBy("date").collect()}

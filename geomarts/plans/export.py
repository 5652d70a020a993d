"""Publishing marts: Parquet copies and single-file CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full microsecond precision in CSV (Spark's default keeps milliseconds only).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the mart at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Replace ``path`` with the rows as one CSV file with a header line.

    One task writes the file, and sorts it by ``order_by`` if given, so ``df`` should be a
    written table rather than a plan with joins of its own.
    NULL is written as an empty field and reads back as NULL; empty text is
    written quoted (``""``), so the file keeps the two apart.
    """
    out = csv_ready(df)
    if order_by:
        out = out.orderBy(*order_by)
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the mart's types (nested columns as text)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


def csv_schema(df: DataFrame) -> T.StructType:
    """The schema an export of ``df`` reads back with."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType())
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else T.StructField(f.name, f.dataType)
            for f in df.schema.fields
        ]
    )

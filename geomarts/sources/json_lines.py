"""The JSON-lines feed: one JSON object per line, loosely typed.

A line is accepted only if it is exactly one complete JSON object.  Spark's
JSON readers stop after the first value and ignore what follows, so each line
is wrapped in ``[`` ``]`` and parsed as a VARIANT: the wrapped text parses only
if the line is a single well-formed value with nothing but blanks after it,
and the one array element must be an object.

Fields are typed by the JSON value they hold, so a wrong type nulls only that
field: integers accept JSON integers and quoted decimal numerals, positions
accept any JSON number, text fields accept only JSON strings.  Unknown keys
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.schemas import INT_PAYLOAD_NAMES, PAYLOAD_NAMES, STORE_COLUMNS

_INTEGER_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
_DECIMAL_NUMERAL = r"^-?[0-9]+\z"
_EVENT_AS_VARIANTS = "struct<" + ", ".join(f"`{n}`: variant" for n in PAYLOAD_NAMES) + ">"
_TOP_AS_VARIANTS = "struct<event: variant, event_type: variant, lat: variant, lon: variant>"


def _wrapped(line: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


_LINE_AS_ARRAY = f"array<{_TOP_AS_VARIANTS}>"


def _parsed(lines: DataFrame) -> DataFrame:
    """Lines with ``_a``: the line wrapped in brackets, parsed once and cast to
    an array of objects whose fields are still variants.

    The parse sits under an ``explode`` of a one-element array: filters on
    its result cannot be pushed below a generator, so the line is parsed
    once instead of once per reference.
    """
    arr = F.try_variant_get(_wrapped(F.col("line")), "$", _LINE_AS_ARRAY)
    return lines.select("date", "line", F.explode(F.array(arr)).alias("_a"))


def _accepted() -> Column:
    # One element that is an object: a non-object element fails the cast.
    return F.coalesce((F.size("_a") == 1) & F.col("_a")[0].isNotNull(), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_int(v: Column) -> Column:
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_VARIANTS), F.try_variant_get(v, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_NUMERAL), text.try_cast("bigint"))
    )


def _as_text(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _as_double(v: Column) -> Column:
    kind = _kind(v)
    is_number = F.lit(False)
    for p in _NUMBER_PREFIXES:
        is_number = is_number | kind.startswith(p)
    return F.when(is_number, F.try_variant_get(v, "$", "double"))




def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines in event-store shape; ``date`` comes from the row.

    Each line is parsed once.  The object is cast in one step to a struct
    whose fields are still variants (so each keeps its JSON type), and the
    payload object likewise; only then is each field checked and typed.
    """
    top = _parsed(lines).where(_accepted()).select("date", F.col("_a")[0].alias("_o"))
    parts = top.select(
        "date",
        F.col("_o.event_type").alias("_type"),
        F.col("_o.lat").alias("_lat"),
        F.col("_o.lon").alias("_lon"),
        F.try_variant_get("_o.event", "$", _EVENT_AS_VARIANTS).alias("_ev"),
    )
    fields = [
        (_as_int(F.col(f"_ev.{n}")) if n in INT_PAYLOAD_NAMES else _as_text(F.col(f"_ev.{n}"))).alias(n)
        for n in PAYLOAD_NAMES
    ]
    return parts.select(
        *fields,
        _as_text(F.col("_type")).alias("event_type"),
        _as_double(F.col("_lat")).alias("lat"),
        _as_double(F.col("_lon")).alias("lon"),
        F.col("date"),
    ).select(*STORE_COLUMNS)


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object, with their date and text."""
    return _parsed(lines).where(_accepted()).select("date", "line")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with their date and text."""
    return _parsed(lines).where(~_accepted()).select("date", "line")

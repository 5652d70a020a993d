"""Current events, deduplication, flattening and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import is_located
from geomarts.functions.parse import parse_event_ts, parse_user_id
from geomarts.schemas import KNOWN_TYPES, STORE_COLUMNS
from geomarts.session import settled

# Digests that are broadcast at once: about 100 MB.
MOST_REPEATED = 4_000_000


def current_events(first: DataFrame, resent: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """First deliveries with re-sent days replaced as a whole, plus a second feed.

    A day present in ``resent`` keeps none of its first-delivery rows, even of
    event types the re-delivery lacks.  The set of re-sent days is bounded by
    the calendar, so it is broadcast to the anti-join instead of shuffling the
    first deliveries.
    """
    resent_days = F.broadcast(resent.select("date").distinct())
    out = first.join(resent_days, "date", "left_anti").select(*STORE_COLUMNS).unionByName(
        resent.select(*STORE_COLUMNS)
    )
    if feed is not None:
        out = out.unionByName(feed.select(*STORE_COLUMNS))
    return out


def dedupe(events: DataFrame) -> DataFrame:
    """One row per distinct event row (payload, type, position and date).

    NULL equals NULL here and text compares exactly; a re-delivery on a later
    date stays a separate row.  Spark deduplicates within each partition
    before the shuffle, so repeated rows cost little network.
    """
    return events.select(*STORE_COLUMNS).dropDuplicates()


def dedupe_history(events: DataFrame, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """The rows of ``dedupe``, without shuffling a whole history.

    Equal rows have equal digests, so only 8-byte digests are shuffled to find those that come more than once.  Rows with any
    other digest are kept where they are; the few left are compared in full.  With more than ``most_repeated`` digests that
    repeat, too many to tell every task, all rows are compared.
    """
    rows = events.select(*STORE_COLUMNS).withColumn("_digest", F.xxhash64(*STORE_COLUMNS))
    repeated = rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_digest")
    repeated = settled(repeated, "repeated")
    if repeated.count() > most_repeated:
        return dedupe(events)
    repeated = F.broadcast(repeated)
    once = rows.join(repeated, "_digest", "left_anti").select(*STORE_COLUMNS)
    return once.unionByName(dedupe(rows.join(repeated, "_digest", "left_semi")))


def _user_id() -> Column:
    t = F.col("event_type")
    return (
        F.when(t == "message", F.col("message_from"))
        .when(t == "reaction", parse_user_id("reaction_from"))
        .otherwise(parse_user_id("user"))
    )


def _event_ts() -> Column:
    is_msg = F.col("event_type") == "message"
    return parse_event_ts(F.when(is_msg, F.col("message_ts")).otherwise(F.col("datetime")))


def flatten(deduped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed events of the three known types.

    ``user_id`` is the sender for messages and the parsed text id otherwise;
    ``event_ts`` is the parsed send or event time (UTC).  Fields that do not
    belong to a row's type are NULL.  ``keep`` adds raw store columns (such as
    ``reaction_type``) after the flat ones.
    """
    t = F.col("event_type")
    is_msg, is_rx, is_sub = t == "message", t == "reaction", t == "subscription"
    return deduped.where(t.isin(*KNOWN_TYPES)).select(
        "event_type",
        "date",
        _user_id().alias("user_id"),
        _event_ts().alias("event_ts"),
        F.when(is_msg | is_rx, F.col("message_id")).alias("message_id"),
        F.when(is_msg, F.col("message_to")).alias("peer_id"),
        F.when(is_msg, F.col("message_group")).alias("group_id"),
        F.when(is_sub, F.col("subscription_channel")).alias("channel_id"),
        "lat",
        "lon",
        *keep,
    )


def subscriptions(flat: DataFrame) -> DataFrame:
    """Flat subscription rows."""
    return flat.where(F.col("event_type") == "subscription")


def memberships(flat: DataFrame) -> DataFrame:
    """Distinct (user_id, channel_id) subscriptions with both ids known."""
    return (
        subscriptions(flat)
        .where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())
        .select("user_id", "channel_id")
        .distinct()
    )


def subscription_sample(flat: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of subscription rows.

    Each row is kept when a 53-bit hash of its values and the seed falls below
    ``fraction``: reruns, partitioning and row order cannot change the subset,
    and equal rows share their fate.
    """
    cols = ["user_id", "channel_id", "event_ts", "date"]
    u = (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return subscriptions(flat).select(*cols).where(u < F.lit(fraction))


def late_arrivals(flat: DataFrame) -> DataFrame:
    """Per delivery day and type: rows, late rows, and the largest delay in days."""
    ts_day = F.to_date("event_ts")
    late = F.col("event_ts").isNotNull() & (ts_day < F.col("date"))
    return flat.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("date", ts_day))).cast("int").alias("max_days_late"),
    )


_CHECKS = ["unknown_type", "bad_user", "bad_time", "no_position", "bad_position"]


def validation_report(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per delivery day, event type and problem: how many rows fail the check.

    Row checks run in one pass; a row may count under several problems.
    ``duplicate`` counts every row beyond the first of a set of equal rows,
    ``unparsed_line`` counts quarantined feed lines (type NULL).
    """
    t = F.col("event_type")
    known = F.coalesce(t.isin(*KNOWN_TYPES), F.lit(False))
    user_id, event_ts = _user_id(), _event_ts()
    lat, lon = F.col("lat"), F.col("lon")
    both_null = lat.isNull() & lon.isNull()
    flags = {
        "unknown_type": ~known,
        "bad_user": known & user_id.isNull(),
        "bad_time": known & event_ts.isNull(),
        "no_position": both_null,
        "bad_position": ~both_null & ~is_located(lat, lon),
    }
    problems = F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in _CHECKS]), lambda x: x.isNotNull()
    )
    per_row = (
        events.select("date", "event_type", F.explode(problems).alias("problem"))
        .groupBy("date", "event_type", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dupes = (
        events.select(*STORE_COLUMNS)
        .groupBy(*STORE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("date", "event_type")
        .agg(F.sum(F.col("n") - 1).alias("rows"))
        .select("date", "event_type", F.lit("duplicate").alias("problem"), "rows")
    )
    unparsed = quarantine.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
        "date",
        F.lit(None).cast("string").alias("event_type"),
        F.lit("unparsed_line").alias("problem"),
        "rows",
    )
    return per_row.unionByName(dupes).unionByName(unparsed).select(
        "date", "event_type", "problem", F.col("rows").cast("bigint").alias("rows")
    )


def user_activity_summary(flat: DataFrame) -> DataFrame:
    """Per user: events of each type, located messages, first/last time, active days."""
    t = F.col("event_type")
    return (
        flat.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(t == "message").alias("messages"),
            F.count_if(t == "reaction").alias("reactions"),
            F.count_if(t == "subscription").alias("subscriptions"),
            F.count_if((t == "message") & is_located()).alias("located_messages"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_distinct("date").alias("active_days"),
        )
    )


def dormant_users(flat: DataFrame, days: int = 30) -> DataFrame:
    """Users whose latest activity day is more than ``days`` before the data's last date."""
    rows = flat.where(F.col("user_id").isNotNull())
    as_of = rows.agg(F.max("date").alias("as_of"))
    last = rows.groupBy("user_id").agg(
        F.max(F.coalesce(F.to_date("event_ts"), F.col("date"))).alias("last_day")
    )
    # as_of is a single row: broadcasting it is size-bounded by construction.
    return (
        last.crossJoin(F.broadcast(as_of))
        .select("user_id", "last_day", F.datediff("as_of", "last_day").cast("int").alias("idle_days"))
        .where(F.col("idle_days") > days)
    )



def resent_day_changes(first: DataFrame, resent: DataFrame) -> DataFrame:
    """What re-delivered days change: rows unchanged, moved to another position, removed and added.

    Equal rows are counted, not compared pairwise: the smaller of both counts is unchanged, and the rest is
    matched again without the position.
    """
    days = F.broadcast(resent.select("date").distinct())
    both = first.join(days, "date", "left_semi").select(*STORE_COLUMNS, F.lit(1).alias("a"), F.lit(0).alias("b"))
    both = both.unionByName(resent.select(*STORE_COLUMNS, F.lit(0).alias("a"), F.lit(1).alias("b")))
    rows = both.groupBy(*STORE_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    rows = rows.withColumn("same", F.least("a", "b"))
    placeless = rows.groupBy(*[c for c in STORE_COLUMNS if c not in ("lat", "lon")]).agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("same").alias("same")
    )
    placeless = placeless.withColumn("moved", F.least(F.col("a") - F.col("same"), F.col("b") - F.col("same")))
    known = F.col("same") + F.col("moved")
    return placeless.groupBy("date", "event_type").agg(
        F.sum("a").alias("first_rows"),
        F.sum("b").alias("resent_rows"),
        F.sum("same").alias("unchanged_rows"),
        F.sum("moved").alias("moved_rows"),
        F.sum(F.col("a") - known).alias("removed_rows"),
        F.sum(F.col("b") - known).alias("added_rows"),
    )


def store_audit(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows delivered and rows stored per day and event type."""
    both = delivered.select("date", "event_type", F.lit(1).alias("a"), F.lit(0).alias("b"))
    both = both.unionByName(stored.select("date", "event_type", F.lit(0).alias("a"), F.lit(1).alias("b")))
    counts = both.groupBy("date", "event_type").agg(F.sum("a").alias("delivered_rows"), F.sum("b").alias("stored_rows"))
    return counts.withColumn("complete", F.col("delivered_rows") == F.col("stored_rows"))

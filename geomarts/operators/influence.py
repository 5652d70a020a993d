"""Structure of the contact graph: closed circles of three and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.social import BLOCK_ROWS, blocked_join, contact_degree
from geomarts.session import settled

DAMPING = 0.85
# Change of a user's influence in the last round, relative to it.  Later rounds add at most six times as much.
TOLERANCE = 1e-4
LINKS_PER_PART = 65_536
ROUNDS_AT_ONCE = 4


def contact_triangles(contacts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per user of the distinct ``contacts`` (user_left, user_right): contacts, triangles and closed_share.

    A triangle is three users who are all in contact.  Every pair is directed from the user with fewer contacts to the
    one with more, and a triangle is found from the corner where two pairs begin.  No user begins more pairs than the
    square root of twice their number, so an account that writes to everyone begins hardly any.
    closed_share is the part of a user's pairs of contacts that are in contact themselves, NULL with one contact.
    """
    degree = settled(contact_degree(contacts), "degree")

    def of(end: str) -> DataFrame:
        return degree.select(F.col("user_id").alias(end), F.struct("contacts", "user_id").alias(f"_{end}"))

    ranked = contacts.join(of("user_left"), "user_left").join(of("user_right"), "user_right")
    begins = F.least("_user_left", "_user_right").getField("user_id")
    ends = F.greatest("_user_left", "_user_right").getField("user_id")
    links = settled(ranked.select(ends.alias("second"), begins.alias("first")), "links")
    corners = blocked_join(links, links.select(F.col("second").alias("third"), "first"), ["first"], block_rows, symmetric=True)
    corners = corners.withColumns({"user_left": F.least("second", "third"), "user_right": F.greatest("second", "third")})
    closed = corners.join(contacts, ["user_left", "user_right"])
    members = closed.select(F.explode(F.array("first", "user_left", "user_right")).alias("user_id"))
    found = degree.join(members.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")), "user_id", "left")
    possible = F.col("contacts").cast("double") * (F.col("contacts") - 1) / 2
    return found.select("user_id", "contacts", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")).withColumn(
        "closed_share", F.when(F.col("contacts") > 1, F.col("triangles") / possible)
    )


def contact_influence(flat: DataFrame, tolerance: float = TOLERANCE, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Per user who wrote to or heard from another: senders (distinct users who wrote to them) and influence.

    Influence flows from senders to recipients: a user passes ``DAMPING`` of it on in equal parts to everyone they
    wrote to, and the rest, with that of users who wrote to nobody, goes to all alike.  It sums to 1.  What goes to
    all alike only scales the solution, so rounds compute the flow on top of 1 for every user and the end divides by the sum.

    The links of a user with many recipients are dealt out in parts, each joined to its own copy of the user's share, and
    what a user receives is added up before it is shuffled.  Every few rounds are written to the shared folder.
    """
    sent = flat.where("event_type = 'message' AND user_id != peer_id")
    links = settled(sent.select(F.col("user_id").alias("sender"), F.col("peer_id").alias("recipient")).distinct(), "links")
    parts = F.ceil(F.col("recipients") / links_per_part)
    senders = links.groupBy("sender").agg(F.count(F.lit(1)).alias("recipients")).withColumn("parts", parts)
    received = links.groupBy("recipient").agg(F.count(F.lit(1)).alias("senders"))
    both = F.coalesce("sender", "recipient").alias("user_id")
    users = senders.join(received, senders["sender"] == received["recipient"], "full")
    users = users.select(both, "recipients", "parts", F.coalesce("senders", F.lit(0)).cast("long").alias("senders"))
    users = settled(users, "users")
    crowded = users.where("parts > 1").select(F.col("user_id").alias("sender"), "parts")
    part = F.coalesce(F.pmod(F.xxhash64("recipient"), F.col("parts")), F.lit(0)).alias("part")
    links = settled(links.join(crowded, "sender", "left").select("sender", part, "recipient"), "links")

    def heard(now: DataFrame) -> DataFrame:
        shares = now.where("recipients > 0").select(
            F.col("user_id").alias("sender"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            (DAMPING * F.col("flow") / F.col("recipients")).alias("share"),
        )
        return links.join(shares, ["sender", "part"]).groupBy(F.col("recipient").alias("user_id")).agg(F.sum("share").alias("heard"))

    now = users.withColumn("flow", F.lit(1.0)).withColumn("before", F.lit(0.0))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            flow = (1 + F.coalesce("heard", F.lit(0.0))).alias("flow")
            now = now.join(heard(now), "user_id", "left").select(*users.columns, flow, F.col("flow").alias("before"))
        now = settled(now, "influence")
        change, total = now.agg(F.max((F.col("flow") - F.col("before")) / F.col("flow")), F.sum("flow")).first()
        if (change or 0) <= tolerance:
            return now.select("user_id", "senders", (F.col("flow") / F.lit(total)).alias("influence"))

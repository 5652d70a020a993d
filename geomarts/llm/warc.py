"""Web archives: pages written as WARC records, and records read back from files cut anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.session import checkpoint_root

# Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 1000
# Repeated payloads known by digest; up to so many (about 60 bytes each) are sent to every task.
_BROADCAST_DIGESTS = 500_000
_BATCH_BYTES = 8 << 20

_END = "\r\n\r\n"
# A record begins with WARC/1. on a new line, which no header can hold.  Payloads can.
_MARK = "\nWARC/1."
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(pages: DataFrame, path: str, captured: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write each page (page_id, url, html) as a WARC 1.1 record to uncompressed files in the new folder ``path``.

    The payload is the html in UTF-8 behind an HTTP header; NULL is an empty payload.  ``captured`` is the time of the
    crawl, such as 2024-05-01T00:00:00Z.  Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest page_id is a ``response`` and the others are ``revisit`` records that refer to it; all other pages
    are responses.  Rows that repeat this largest page_id are all responses; a group without any page_id has no
    revisits.  A NULL url leaves out the target, a NULL page_id gives a record whose id has no number.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (
        known.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
        .checkpoint()
    )
    if repeated.count() <= _BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    marked = known.join(repeated, "digest", "left").withColumn("original", original)
    marked.select(_record(captured).alias("value")).write.option("lineSep", _END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, whatever their payloads hold and wherever Spark cuts the files.

    Tasks read stretches of the files and take every mark of a record for a candidate, also one inside a payload.  Each
    candidate's length leads to its successor; only candidates that are reached from the start of their file are
    records.  A damaged or cut-off record ends its file: it is left out together with all that follows, and so is a
    file that does not begin with a record.  A record can hold up to 2 GB.

    Output: file, record_type, record_id, target_uri, date, refers_to, payload_digest (as in the header, NULL if absent)
    and payload (BINARY; for HTTP responses what follows the HTTP header).
    """
    checkpoint_root(spark)
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).mapInArrow(
        _pieces, "file string, until bigint, at bigint, whole boolean, record binary"
    )
    records = pieces.where("whole").select("file", "record")
    if not blocks.where("entry > start").isEmpty():
        # Records with marks in their payload that reach into another stretch are put together from their pieces.
        parts = F.array_sort(F.collect_list(F.struct("at", F.col("record").cast("string").alias("part"))))
        cut = pieces.where("NOT whole").groupBy("file", "until").agg(F.min("at").alias("at"), parts.alias("parts"))
        cut = cut.select("file", (F.col("until") - F.col("at")).alias("size"), F.array_join("parts.part", "").alias("record"))
        complete = F.octet_length("record") + len(_MARK) >= F.col("size")
        records = records.unionByName(cut.where(complete).select("file", F.col("record").cast("binary").alias("record")))
    return _fields(records)


def _record(captured: str) -> Column:
    """A page as a record, without the two empty lines that end it."""
    revisit = F.col("original").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    # Line ends in an address would start a header of their own.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        F.lit(f"WARC-Date: {captured}"),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat_ws("\r\n", line("WARC-Refers-To", name("original")), F.lit(f"WARC-Profile: {_REVISIT}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )


def _header(head: str, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def _fields(records: DataFrame) -> DataFrame:
    """Header fields and payload of whole records."""
    split = records.withColumn("head", F.substring_index(F.col("record").cast("string"), _END, 1))
    content = F.substring("record", F.octet_length("head") + 5, _header("head", "Content-Length").cast("int"))
    split = split.withColumn("content", content)
    http = F.coalesce(_header("head", "Content-Type").startswith("application/http"), F.lit(False))
    inner = F.octet_length(F.substring_index(F.col("content").cast("string"), _END, 1)) + 5
    return split.select(
        "file",
        _header("head", "WARC-Type").alias("record_type"),
        _header("head", "WARC-Record-ID").alias("record_id"),
        _header("head", "WARC-Target-URI").alias("target_uri"),
        _header("head", "WARC-Date").alias("date"),
        _header("head", "WARC-Refers-To").alias("refers_to"),
        _header("head", "WARC-Payload-Digest").alias("payload_digest"),
        F.when(http, F.substring("content", inner, F.octet_length("content"))).otherwise(F.col("content")).alias("payload"),
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The text between marks, with the stretch it was read in and how far from its start the next record begins.

    ``span`` is NULL where the text is no record: a record has a length and an empty line behind its header.
    """
    # The mark's line end may be the last of the empty line, if the content begins with a mark.
    head = F.substring_index(F.concat("value", F.lit(_MARK[0])), _END, 1)
    length = F.when(F.octet_length("head") <= F.octet_length("value"), _header("head", "Content-Length"))
    lines = spark.read.option("lineSep", _MARK).text(path).withColumn("head", head).withColumn("length", length)
    span = F.octet_length("head") + F.expr("try_cast(length AS bigint)") + (2 * len(_END) + len(_MARK) - 1)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.octet_length("value").cast("long").alias("size"),
        span.alias("span"),
        F.col("value").startswith(_MARK[1:]).alias("marked"),
        F.col("value").cast("binary").alias("value"),
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per stretch of a file: where its first line starts, and the first record from there on.

    Positions count bytes of the file up to the start of a line.  A stretch inside the last record has the end of the
    file for an entry; one behind a damaged record has none.  There is one row for each stretch that Spark reads as a
    whole (spark.sql.files.maxPartitionBytes, 128 MB), so the table is a millionth of the files and can be broadcast.
    """
    links = lines.drop("value").mapInArrow(_links, "file string, block bigint, at bigint, to bigint").checkpoint()
    by_file = Window.partitionBy("file")
    ordered = by_file.orderBy("block")
    blocks = links.where("at IS NULL").select(
        "file",
        "block",
        (F.sum("to").over(ordered) - F.col("to")).alias("start"),
        # What follows the last record is a mark without its first byte, were there another record.
        (F.sum("to").over(by_file) - 1).alias("end"),
    )
    blocks = blocks.checkpoint()
    candidates = links.where("at IS NOT NULL").join(blocks, ["file", "block"])
    candidates = candidates.select("file", "block", (F.col("at") + F.col("start")).alias("at"), (F.col("to") + F.col("start")).alias("to"), "end")
    candidates = candidates.checkpoint()
    reached = _reached(candidates.select("file", "at", "to"))
    entries = candidates.join(reached, ["file", "at"], "left_semi")
    entries = entries.groupBy("file", "block").agg(F.min("at").alias("at"), F.max(F.col("to") == F.col("end")).alias("closed"))
    following = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    entry = F.coalesce(F.first("at", ignorenulls=True).over(following), F.when(F.max("closed").over(by_file), F.col("end")))
    return blocks.join(entries, ["file", "block"], "left").select("file", "block", "start", entry.alias("entry")).checkpoint()


def _reached(links: DataFrame) -> DataFrame:
    """file, at: the candidates reached from the start of each file, by pointers that double their steps."""
    places = links.select("file", "at")
    reached = places.where("at = 0")
    while True:
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("to").alias("at"))
        new = ahead.join(places, ["file", "at"], "left_semi").join(reached, ["file", "at"], "left_anti").checkpoint()
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new).checkpoint()
        further = links.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        links = links.join(further, ["file", "to"], "left").select("file", "at", F.coalesce("next", "to").alias("to"))
        links = links.checkpoint()


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bool, pa.RecordBatch]]:
    """The rows of the batches by stretch: file, block, whether the stretch begins with them, rows."""
    last = None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(files) != 0)) + 1
        bounds = [0, *cuts.tolist(), len(blocks)]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end > begin:
                part = batch.slice(begin, end - begin)
                at = part.column("file")[0].as_py(), int(blocks[begin])
                yield *at, at != last, part
                last = at


def _spans(part: pa.RecordBatch, block: int, first: bool) -> np.ndarray:
    """The spans of candidates, -1 for other lines.  The first line of a file has its mark within it."""
    span = part.column("span").fill_null(-1).to_numpy().astype(np.int64)
    if block == 0 and first and not part.column("marked")[0].as_py():
        span[0] = -1
    return span


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate of a stretch, where its chain leaves the stretch; and the length of the stretch."""
    at, sizes, spans = None, [], []

    def chained() -> pa.RecordBatch:
        size, span = np.concatenate(sizes) + len(_MARK), np.concatenate(spans)
        ends = np.cumsum(size)
        starts, total = ends - size, int(ends[-1])
        rows = np.flatnonzero(span >= 0)
        begin, to = starts[rows].tolist(), (starts + span)[rows].tolist()
        leaves: dict[int, int | None] = dict.fromkeys(begin)
        for place, successor in zip(reversed(begin), reversed(to), strict=True):
            leaves[place] = successor if successor >= total - 1 else leaves.get(successor)
        count = len(begin) + 1
        return pa.RecordBatch.from_arrays(
            [
                pa.array([at[0]] * count, pa.string()),
                pa.array([at[1]] * count, pa.int64()),
                pa.array([*begin, None], pa.int64()),
                pa.array([*leaves.values(), total], pa.int64()),
            ],
            names=["file", "block", "at", "to"],
        )

    for file, block, first, part in _stretches(batches):
        if first:
            if at:
                yield chained()
            at, sizes, spans = (file, block), [], []
        sizes.append(part.column("size").to_numpy())
        spans.append(_spans(part, block, first))
    if at:
        yield chained()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each stretch, walked from its first record on, and the pieces of records cut by its ends.

    All pieces of a record carry the position behind it (``until``) and their own.
    """
    made: list[tuple] = []
    # The position of the current line, and that of the next record; NULL where no more records follow.
    file, place, expected = "", 0, None
    # The open piece: the position behind its record, its own, whether it begins the record, its lines.
    until, at, begins, parts = 0, 0, False, []

    def close() -> None:
        if parts:
            whole = begins and expected in (place, place - 1)
            made.append((file, until, at, whole, _MARK.encode().join(parts)))

    def batch() -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*made, strict=True), kinds, strict=True)]
        made.clear()
        return pa.RecordBatch.from_arrays(arrays, names=["file", "until", "at", "whole", "record"])

    for name, block, first, rows in _stretches(batches):
        if first:
            close()
            file, place, expected = name, rows.column("start")[0].as_py(), rows.column("entry")[0].as_py()
            until, at, begins, parts = expected, place, False, [b""] if expected is not None and expected > place else []
        lines = zip(rows.column("value"), rows.column("size").to_pylist(), _spans(rows, block, first).tolist(), strict=True)
        for value, size, span in lines:
            if expected is None:
                break
            if place == expected and span >= 0:
                close()
                until, at, begins, parts, expected = place + span, place, True, [value.as_py()], place + span
            elif place < expected:
                parts.append(value.as_py())
            else:
                expected, parts = None, []
            place += size + len(_MARK)
        if sum(len(row[-1]) for row in made) > _BATCH_BYTES:
            yield batch()
    close()
    if made:
        yield batch()

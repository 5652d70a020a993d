import hashlib
import random

import pytest

from geomarts.llm import warc

CAPTURED = "2024-05-01T00:00:00Z"


def record(payload: bytes, number: int) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{number}>\r\ncontent-length:  {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


@pytest.fixture
def cut_small(spark):
    def cut(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)

    yield cut
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_survive_any_cut(spark, tmp_path, cut_small):
    rnd = random.Random(4)
    expected = {}
    (tmp_path / "in").mkdir()
    for file in range(3):
        data = b""
        for number in range(25):
            inner = record(b"inner\r\n" * rnd.randrange(3), 9000 + number)
            payload = b"".join(
                rnd.choice([inner, b"\r\n\r\nWARC/1.1\r\n", b"\r\n", b"\nWARC/1.", b"\xff\x00plain " * 9, b"W", "é".encode()])
                for _ in range(rnd.randrange(7))
            )
            expected[f"<urn:x:{file * 100 + number}>"] = payload
            data += record(payload, file * 100 + number)
        (tmp_path / "in" / f"{file}.warc").write_bytes(data)
    for size in (61, 257, 1 << 20):
        cut_small(size)
        got = warc.read_warc(spark, str(tmp_path / "in")).collect()
        assert len(got) == len(expected)
        assert {r.record_id: bytes(r.payload) for r in got} == expected


def test_damage_ends_a_file(spark, tmp_path, cut_small):
    good = [record(b"payload %d" % i * 5, i) for i in range(6)]
    files = {
        "whole": b"".join(good[:2]),
        "wrong-length": good[2] + good[3].replace(b"length:  45", b"length:  40") + good[4],
        "cut-off": good[5] + good[0][:-20],
        "junk-first": b"junk " + good[0],
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    for size in (50, 1 << 20):
        cut_small(size)
        got = sorted((r.file.rsplit("/")[-1], r.record_id) for r in warc.read_warc(spark, str(tmp_path)).collect())
        assert got == [("cut-off", "<urn:x:5>"), ("whole", "<urn:x:0>"), ("whole", "<urn:x:1>"), ("wrong-length", "<urn:x:2>")]


def test_pages_make_a_round_trip(spark, tmp_path, cut_small):
    long = "<p>é</p>" * 200
    rows = [
        (1, "http://a.example/", long, "x"),
        (7, "http://b.example/\r\nX: 1", long, "x"),
        (5, None, long, "x"),
        (2, "u", "short", "x"),
        (3, "u", "short", "x"),
        (4, "u", None, "x"),
        (6, "u", "", "x"),
        (8, "u", record(b"a page about archives", 1).decode() * 20, "x"),
        (None, "u", long, "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    warc.write_warc(pages, str(tmp_path / "out"), CAPTURED)
    cut_small(300)
    got = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(rows)
    for page_id, url, html, _ in rows:
        r = got[f"<urn:page:{'' if page_id is None else page_id}>"]
        again = page_id in (1, 5, None)
        assert r.record_type == ("revisit" if again else "response")
        assert r.refers_to == ("<urn:page:7>" if again else None)
        assert bytes(r.payload).decode() == ("" if again else html or "")
        assert r.payload_digest == "sha1:" + hashlib.sha1((html or "").encode()).hexdigest()
        assert (r.date, r.target_uri) == (CAPTURED, url and url.replace("\r\n", "%0D%0A"))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_warc(pages, str(tmp_path / "none"), CAPTURED)
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0

"""Archived pages come back byte for byte, each payload stored once."""

import hashlib
import re

import pytest

from keyhaven.llm import web_archive


def test_round_trip(spark, tmp_path):
    long, short = "é<p>" * 400, "s" * 999
    rows = [(1, "http://a/1", long), (5, "http://a/5", long), (3, None, long), (None, "http://n", long), (5, "http://a/5", long),
            (7, "http://s", short), (8, "http://s", short), (9, "http://e\r\nX: y", None), (10, "http://e", ""), (11, "u", "t" * 1000)]
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = web_archive.read_archive(spark, folder).withColumn("record", web_archive.record_bytes()).collect()
    assert len(got) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        data = html[r.page_id]
        revisit = r.page_id in (1, 3, None)
        assert bytes(r.payload) == data and r.payload_bytes == len(data)
        assert r.payload_digest == hashlib.sha1(data).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", "5") if revisit else ("response", None))
        block = b"" if revisit else data
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert rest == block + b"\r\n\r\n"
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) and "X" not in fields
        assert fields["WARC-Record-ID"] == f"<urn:page:{r.page_id or ''}>"
    assert spark.read.parquet(f"{folder}/payloads").count() == len(set(html.values()))


def test_damage_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), folder)
    stored = spark.read.parquet(f"{folder}/payloads")
    other = str(tmp_path / "other")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{other}/records")
    stored.selectExpr("address", "cast('y' as binary) payload").write.parquet(f"{other}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, other).collect()
    assert re.fullmatch("[0-9a-f]{64}", stored.first().address)


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_archive(spark, folder).count() == 0

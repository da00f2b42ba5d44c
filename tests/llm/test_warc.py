import hashlib

from tradewind.llm.warc import archive_round_trip, mark_revisits, write_archives

LONG = "<p>größe 漢字 😀\r\n\r\nWARC/1.1\r\n</p>" * 400
HTML = [None, "", "<p>a</p>", "<p>a</p>", LONG, LONG, LONG + "x", "\r\n\r\n" * 40, "é" * 999, "y" * 99, "y" * 99, "y" * 100, "y" * 100]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_with_small_segments(spark):
    rows = [(i, None if i == 2 else f"http://example.com/{i}\r\nX: y", h) for i, h in enumerate(HTML)]
    got = {r.page_id: r for r in archive_round_trip(pages(spark, rows), segment_bytes=50).collect()}
    assert len(got) == len(HTML)
    for i, h in enumerate(HTML):
        body = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        first = next(k for k, x in enumerate(HTML) if (x or "") == (h or "")) if len(body) >= 100 else i
        assert got[i].record_type == ("response" if first == i else "revisit")
        assert got[i].refers_to == (None if first == i else first)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "u", LONG), (1, "u", LONG), (None, None, LONG), (2, "u", LONG)]
    got = archive_round_trip(pages(spark, rows), segment_bytes=1000).collect()
    kinds = sorted((r.page_id or 0, r.record_type) for r in got)
    assert kinds == [(0, "response"), (1, "response"), (1, "response"), (2, "revisit")]
    assert len({(r.payload_bytes, r.payload_digest) for r in got}) == 1
    assert archive_round_trip(pages(spark, [])).count() == 0


def test_records_follow_the_format(spark, scratch):
    write_archives(mark_revisits(pages(spark, [(5, "http://example.com/", "z" * 120)])).coalesce(1), scratch + "/w", 50)
    text = "".join(spark.read.text(scratch + "/w", wholetext=True).toPandas()["value"])
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith("\r\n\r\n")
    assert text.count("WARC-Type: continuation\r\n") == 2 and text.count("WARC-Segment-Number: ") == 3

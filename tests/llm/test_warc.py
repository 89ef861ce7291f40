import hashlib

from kestrel.llm import files, warc


def test_round_trip_of_odd_pages(spark, tmp_path):
    same = "é" * 80
    pages = [(5, "http://a/ü b\r\nX: y", same), (2, None, same), (9, "c", same), (3, "d", None), (4, "e", ""), (6, "f", "short"), (7, "g", "short"), (8, "h", "x\r\n\r\n" * 50_000)]
    table = spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write(table, out=str(tmp_path))
    assert index.count() == len(pages)
    found = {r["page_id"]: r for r in warc.read(index).collect()}
    for page, url, html in pages:
        data, r = (html or "").encode(), found[page]
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(data), hashlib.sha256(data).hexdigest())
        revisit = page in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    assert [r["url"] for r in warc.read(index.filter("url = 'd'")).collect()] == ["d"]
    assert warc.read(warc.write(table.limit(0))).count() == 0


def test_neighbouring_ranges_are_read_together(tmp_path):
    path = str(tmp_path / "f")
    data = bytes(range(256)) * 100
    with open(path, "wb") as file:
        file.write(data)
    ranges = [(path, 0, 10), (path, 10, 5), (path, 400, 20), (path, 25_000, 30), (path, 3, 4)]
    for join in (0, 1000):
        assert list(files.read_ranges(ranges, join=join, most=500)) == [data[o : o + n] for _, o, n in ranges]

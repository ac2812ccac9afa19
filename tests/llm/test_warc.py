import hashlib

from hypothesis import given
from hypothesis import strategies as st

from streamload.llm.warc import capture_index, merge_runs, read_archive, url_key, write_archive

# Pages made up for the test; several hold what also ends a record.
PAGES = [(1, "http://b.org/x", "a\r\n\r\nb" * 300), (2, "http://a.org/x", "a\r\n\r\nb" * 300), (3, "http://a.org/y", None), (4, None, ""),
         (5, "http://c.org/\r\nX: y", "\r\n\r\n"), (6, "http://a.org/x#f", "é" * 600), (7, "nothing", "é" * 600), (8, "u", "é" * 499),
         (9, "u", "é" * 499), (10, "u", "WARC/1.1\r\n\r\n\r\n"), (11, "u", "x" * 3_000_000), (None, "u", "é" * 600), (12, "u", "\r\n")]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(*p, 1, "t") for p in PAGES], "page_id long, url string, html string, size int, type string")
    write_archive(df.repartition(3), str(tmp_path / "warc"))
    got = read_archive(spark, str(tmp_path / "warc"), payloads=True).collect()
    assert len(got) == len(PAGES)
    for i, url, html in PAGES:
        r = next(r for r in got if r.id == (None if i is None else str(i)))
        payload = (html or "").encode()
        assert (r.payload_bytes, r.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.type, r.refers) == {1: ("revisit", "2"), 6: ("revisit", "7")}.get(i, ("response", None))
        assert r.payload == (payload if r.type == "response" else None)
        assert r.url == (url or "").replace("\r", "%0D").replace("\n", "%0A")
    index = capture_index(read_archive(spark, str(tmp_path / "warc"))).orderBy("position").collect()
    keys = [(r.key, r.at, r.file, r.offset) for r in index]
    assert keys == sorted(keys) and len(keys) == len(PAGES)


def test_files_that_end_in_line_ends(spark, tmp_path):
    for n in range(6):
        folder, html = str(tmp_path / f"ends{n}"), "<p>a</p>" + "\r\n" * n
        write_archive(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string").coalesce(1), folder)
        assert [bytes(r.payload) for r in read_archive(spark, folder, payloads=True).collect()] == [html.encode()]


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert capture_index(read_archive(spark, str(tmp_path / "none"))).count() == 0


@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_merging_keeps_order_and_ties(lists):
    lists = [sorted(x) for x in lists]
    assert list(merge_runs(lists)) == sorted(((r, i) for r, x in enumerate(lists) for i in range(len(x))), key=lambda p: (lists[p[0]][p[1]], p))


def test_url_keys():
    assert url_key("https://www.Example.org/A?b#c") == "org,example,www)/A?b"
    assert url_key("http://a.b") == "b,a)" and url_key("") == ")"

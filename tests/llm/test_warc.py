"""Archives return every page; look-ups return what a filter would."""

import base64
import hashlib

from subledger.llm import warc
from subledger.session import new_run_dir


def made_up_pages():
    """Pages made up for the test, with copies, odd URLs, nulls and line ends that look like record ends."""
    html = ["<p>a</p>", "", None, "x\r\n\r\nWARC/1.1\r\n\r\n", "é\U0001f600", "y" * 200_000]
    urls = ["http://www.example.com/a?b=1#c", "https://Example.org", None, "not a url", "http://[bad", "http://x.example/\n é\t|"]
    return [(i, urls[i % 6] if i % 7 else urls[0], html[i * i % 6], "k") for i in range(150)] + [(None, urls[0], "n", "k")]


def test_every_page_comes_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 4)
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(7)
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    last = {}
    for i, _, html, _ in rows:
        if i is not None:
            last[html or ""] = max(i, last.get(html or "", -1))
    assert len(got) == len(rows)
    for i, _, html, _ in rows:
        r, data = got[i], (html or "").encode()
        refers = last.get(html or "") if last.get(html or "") != i else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", refers) if refers is not None else ("response", None))
        assert r.payload == (None if refers is not None else html or "")


def test_lookup_of_some_keys(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 3)
    root = new_run_dir(spark, "warc-test")
    pages = spark.createDataFrame(made_up_pages() * 2, "page_id long, url string, html string, k string")
    captures = warc.write_archives(pages, root)
    index = warc.build_index(captures, root)
    keys = captures.select("capture_key").distinct().orderBy("capture_key").collect()[::9]
    wanted = spark.createDataFrame([tuple(k) for k in keys] + [("absent",), ("zz absent",)], "capture_key string")
    found = warc.find_captures(index, root, wanted)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, captures.join(wanted, "capture_key").select(found.columns).collect()))


def test_empty_table(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_url_keys():
    assert warc.url_key("http://a.Example.com/x?y=1") == "com,example,a)/x?y=1"
    assert "\t" not in warc.url_key("http://a/\tb") and "\n" not in warc.url_key("\n")

"""Operators over web pages. Pages, hosts and records built here are made up for the tests."""

import gzip
import random
import re
import time
import zlib
from itertools import product

from pyspark.sql import functions as F

from millrun.llm import archives, main_text, markup, queries, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><script>var x = "</p><p>no";</script>
<article><h1>Caf&eacute; &amp; more</h1><p>The first   paragraph<br>goes <b>on</b> here.<p>Yes.
<div class="ad">Buy now, it is cheap and good.</div><p>The last paragraph ends it all &lt;here&gt;.</article>
<section class="comments"><p>A reader writes a long comment about the article, as readers do.</p></section>
<aside>Read this too</aside><form><label>Mail</label><input></form><footer>&copy; Site"""


def test_main_text_of_a_page():
    assert main_text.main_blocks(PAGE) == [
        "Café & more", "The first paragraph goes on here.", "Yes.", "The last paragraph ends it all <here>."]


TEN = [f"Sentence number {i} of the article tells what happened that day in the town." for i in range(5)] + [
    "Fresh bread", "Two eggs", "A cup of milk", "Some salt", "Sugar"]
ARTICLE = "".join(f"<p>{t}</p>" for t in TEN[:5]) + "<ul>" + "".join(f"<li>{t}</li>" for t in TEN[5:]) + "</ul>"
AROUND = ("<header><a href=/>Home</a></header><nav><ul><li><a href=/a>News of the day</a></li></ul></nav>{}"
          "<div class='comments-area'><p>A reader writes a long comment about the article, as readers do.</p></div>"
          "<form><label>Your mail</label><p>Leave your address and get all the news every single morning.</p></form>"
          "<footer>All rights reserved by the owner of this site.</footer>")


def test_articles_survive_class_names_forms_and_broken_elements():
    for inside in ("<article class='post has-comments'>{}</article>", "<article class='tag-search no-sidebar'>{}</article>",
                   "<div>{}</div>", "<main><div class='is-search'>{}</div></main>", "<div><svg><path d=''>{}</div>",
                   '<div title="5" tall">{}</div>'):
        page = AROUND.format(inside.format(ARTICLE))
        for body in ("<body>{}", "<body class='single no-sidebar search-page'>{}", "<form id='aspnetForm' class=x>{}</form>"):
            if "form" in body:  # a form cannot hold another one
                page = page.replace("<form>", "<fieldset>").replace("</form>", "</fieldset>")
            assert main_text.main_blocks(body.format(page)) == TEN, (inside, body)


def test_time_grows_with_the_page_only():
    for part in ("<p>A short paragraph of the page.</p>", "<div><a href='x>link</a>", "<svg><p>x", "<form><h1>a", "<p>a</p><nav>b</nav>",
                 '<p title="a>b'):
        start = time.monotonic()
        main_text.main_blocks(part * 50_000)
        assert time.monotonic() - start < 20, part


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 8)
        costs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = [rng.randint(0, 5) for _ in range(n - 1)]

        def price(kept):
            return sum(b if k else a for k, (a, b) in zip(kept, costs)) + sum(
                e for e, x, y in zip(edges, kept, kept[1:]) if x != y)

        best = min(price(kept) for kept in product((False, True), repeat=n))
        assert abs(price(main_text.source_side(costs, edges)) - best) < 1e-6


def test_broken_markup_and_odd_pages(spark):
    deep = "<div><p>word " * 5000
    for page in ("", "<", "<p", "<!-- open", "text only", "<script>x", "</div></p>", "&bogus; &#0; &#x110000;", deep):
        markup.blocks(page)
        main_text.main_blocks(page)
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in main_text.main_text(pages).collect()] == ["", "", ""]
    assert main_text.main_text(pages.where("false")).isEmpty()


def test_url_parts_and_rules(spark):
    urls = ["https://WWW.Example.com/en/a?b#c", "http://blog.example.com/en/x", "http://example.com", "https://a.net/fr/",
            "ftp://notexample.com/en/", "no scheme/en/", None, "x://h?u=http://y.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge(pages, queries.URL_RULES).collect()}
    assert got == {
        0: ("www.example.com", "/en/a", "www.example.com/en/"), 1: ("blog.example.com", "/en/x", "example.com/en/"),
        2: ("example.com", "", None), 3: ("a.net", "/fr/", "net/fr/"), 4: ("notexample.com", "/en/", "com/"),
        5: ("", "", None), 6: ("", "", None), 7: ("h", "", None)}
    assert url_filter.judge(pages.where("false"), queries.URL_RULES).isEmpty()


def test_trees_learn_lexical_signs(spark):
    """Blocked hosts have long, digit-heavy paths; URLs outside the rules are judged by that."""
    def url(k, bad, top):
        path = f"{k * 7919 % 10**9}{k * 104729 % 10**9}/x?a={k}&b={k}&c={k}" if bad else "about/us"
        return f"http://{'bad' if bad else 'good'}.{top}/{path}"

    rows = [(k, url(k, k % 2, "test" if k < 400 else "other")) for k in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = url_filter.judge(pages, {"bad.test/": "block", "good.test/": "allow"}).where("rule is null")
    right = found.where(F.expr("verdict = if(page_id % 2 = 1, 'block', 'allow')")).count()
    assert found.count() == 200 and right >= 190


def test_derived_records_link_to_their_response(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.test/", "<p>One &amp; two</p><p>Three"), (2, None, None)],
                                  "page_id long, url string, html string")
    records = [r[0].encode() for r in pages.select(
        archives.response_record(F.col("url"), F.col("html"), "2024-08-08T00:00:00Z")).collect()]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    read = archives.read_records(spark, str(tmp_path))
    assert sorted(bytes(r.record) for r in read.collect()) == sorted(records)
    rows = archives.derivatives(read).collect()
    assert len(rows) == 4
    first = {r.record_type: r for r in rows if r.target_uri == "http://a.test/"}
    assert first["conversion"].content == "One & two\nThree"
    source, _ = archives.parts(records[0])
    for r in first.values():
        fields, block = archives.parts(bytes(r.record))
        assert fields["warc-refers-to"] == r.refers_to == source["warc-record-id"]
        assert fields["warc-block-digest"] == archives.digest(block[:int(fields["content-length"])])
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", r.record_id)
    assert "http-content-type: text/html" in first["metadata"].content
    bad = spark.createDataFrame([(None,), (b"",), (b"junk",)], "record binary")
    assert archives.derivatives(bad).isEmpty() and archives.derivatives(spark.createDataFrame(rows)).isEmpty()


def warc(kind, block, version="1.1", size=None):
    return (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Target-URI: http://a.test/WARC/1.1/\r\n"
            f"Content-Length: {len(block) if size is None else size}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_records_of_both_versions_and_with_version_lines_inside(spark, tmp_path):
    """Records made up for the test: some quote version lines or whole records, one gives a wrong length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n"
    quoted = warc("response", http + b"quoted", size=10**6) + warc("response", http + b"quoted too", "1.0")
    records = [warc("warcinfo", b"software: x\r\n"), warc("response", http + b"one \xff\r\n"),
               warc("response", http + b"before\r\nWARC/1.0\r\nbetween \xff\r\nWARC/1.1\r\n" + b"after " * 50, "1.0"),
               warc("response", http + quoted * 9), warc("response", http + b"damaged", size=5000),
               *(warc("response", http + b"page %d" % k, f"1.{k % 2}") for k in range(20)), warc("response", http + quoted)]
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "plain" / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    damaged = records[4]
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("700", limit):  # records lie across several splits, or in one
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            read = [bytes(r.record) for r in archives.read_records(spark, str(tmp_path / "plain")).collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
        assert sorted(r.rstrip() for r in read if b"damaged" in r) == [damaged.rstrip()] * 2
        assert sorted(r for r in read if b"damaged" not in r) == sorted([r for r in records if r != damaged] * 2)


def test_encoded_bodies_give_the_same_text():
    page = b"<html><body><p>" + "Café in the old town. ".encode() * 5_000 + b"</p></body>"
    text = archives.payload_text({}, page)
    raw = zlib.compressobj(9, zlib.DEFLATED, -15)

    def chunked(body):
        cut = [body[i:i + 7_000] for i in range(0, len(body), 7_000)]
        return b"".join(b"%x;name=x\r\n%s\r\n" % (len(c), c) for c in cut) + b"0\r\n\r\n"

    for encoding, body in (("gzip", gzip.compress(page)), ("deflate", zlib.compress(page)), ("", page), ("gzip", page),
                           ("deflate", raw.compress(page) + raw.flush()), ("deflate, gzip", gzip.compress(zlib.compress(page)))):
        headers = {"content-encoding": encoding}
        assert archives.payload_text(headers, body) == text
        assert archives.payload_text(headers | {"transfer-encoding": "chunked"}, chunked(body)) == text
        assert archives.payload_text(headers | {"transfer-encoding": "chunked"}, body) == text
    assert text.startswith(archives.payload_text({"content-encoding": "gzip"}, gzip.compress(page)[:100])[:20])
    assert archives.payload_text({"content-encoding": "br"}, b"\x1b\x05\x00") == ""

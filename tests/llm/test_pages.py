"""Corpus operators over web pages and chats, on small made-up rows."""

import base64
import hashlib
import tracemalloc

import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs

from salesforge.llm import main_text, url_rules, warc
from salesforge.llm.chat import END, START, format_chats, parse_chat


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/", "block"), ("www.example.net", "/en/a", "allow"), ("", "/", "block"), (None, "/", "block")]
    urls = ["http://WWW.Example.net/en/abc?x", "https://example.net/en/", "x://a.example.net/en/b#c", "http://notexample.net", "http://badnet/", "http://net/",
            "http://example.com/en/", "no scheme", "", None, "http://", "a://b://c.net/x"]
    urls += ["http://hot.example.net/en/a"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.match_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    want = []
    for url in urls:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([i for c in "/?#" if (i := rest.find(c)) >= 0], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((host, path, *(max(fits)[3:] if fits else (None, "allow"))))
    assert got == dict(enumerate(want))
    assert url_rules.match_url_rules(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b\r\nc", "same"), (2, None, "same"), (3, "http://é/", "ü" * 5), (4, "u", None), (5, "u", ""), (6, "u", "big " * 400_000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(index).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[i].payload == (None if got[i].refers_to else data)
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None, 6: None, None: None}
    one = warc.read_records(index.filter("record_id = 3")).collect()
    assert [bytes(r.payload).decode() for r in one] == ["ü" * 5]
    files, path = fs.FileSystem.from_uri(index.first().bundle)
    with files.open_input_stream(path, compression=None) as file:  # any reader can read a bundle from start to end
        assert zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read(8) == b"WARC/1.1"
    large = {r.record_id: r.record_type for r in warc.read_archives(warc.write_archives(pages, "2024-01-01T00:00:00Z", least_bytes=5)).collect()}
    assert set(large.values()) == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), "2024-01-01T00:00:00Z")).count() == 0


def test_archives_of_a_repeated_id(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "c"), (3, "a")]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, "2024-01-01T00:00:00Z")).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert sorted((r.record_id, r.payload_digest) for r in records) == sorted((i, digest(html)) for i, html in rows)
    assert {(r.record_id, bytes(r.payload).decode()) for r in records if r.refers_to is None} == {(1, "b"), (3, "a"), (3, "c")}


def test_chats_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    odd = f"{START}system<|im_sep|>no{END} <|| <|"
    rows = [(1, 1, "assistant", odd), (1, 0, "user", "hé\n"), (2, 0, None, None), (None, 0, "assistant", "x"), (1, 2, odd, ""), (1, 3, "assistant", "é"), (1, 3, "assistant", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_chats(turns).collect()}
    assert parse_chat(got[1].formatted) == [("user", "hé\n"), ("assistant", odd), (odd, ""), ("assistant", "é"), ("assistant", "é")]
    spans = [got[1].formatted[s.start : s.end].replace("<||", "<|") for s in got[1].loss_spans]
    assert spans == [odd, "é", "é"] and parse_chat(got[2].formatted) == [("", "")] and len(got[None].loss_spans) == 1
    assert format_chats(turns.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="post"><header>Site</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div>%s<aside>More</aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    "html, text",
    [
        ('<article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>four&nbsp; \n five<div class="comments"><p>first!</div></article>', "A & B\n\none two three\n\nfour five"),
        ('<div class="content"><p>x < y</p><script>var a="</p>";</script><ul><li>i<li>j</ul></div><div>Teaser</div>', "x < y\n\ni\n\nj"),
        ("<div><p>only</p></div>", "only"),
        ('<div class="layout has-sidebar"><article><p>story</article><div class="sidebar">More</div></div><div>Teaser</div>', "story"),
        ('<div class="page with-comments"><div class="content">story</div><div class="comments"><article>first!</article></div></div>', "story"),
        ('<div class="sidebar right"><article><p>story<div class="comments"><article>first!</article></div></article></div>', "story"),
        ('<form id="search"><main>story</main></form>', "story"),
        ('<div class="widget-area"><div class="content">story</div></div>', "story"),
        ('<article>story</article><div class="related"><article>card</article></div>', "story"),
        ("<article><figure><img src=a><figcaption>A cat</figcaption></figure><p>so</article>", "A cat\n\nso"),
        ("<article><p>As <math><mi>a</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>a=\\frac12</annotation></math> holds</article>", "As a = 1 2 holds"),
        ("<article><p>See <svg><title>Icon</title><g><path d='M0'/><text>x + y</text></g></svg> here<p>end</article>", "See x + y here\n\nend"),
        ('<article><h2 id="related-work">Related work</h2><p id="comments">so</p></article>', "Related work\n\nso"),
        ('<article><div class="share-price"><p>Shares rose 3 percent.</p></div></article>', "Shares rose 3 percent."),
        ('<article><p class="notice-period">A month</p><section id="comments-on-the-treaty">It holds</section></article>', "A month\n\nIt holds"),
        ('<article>story<div class="related-posts">More</div><div id="user_comments">first!</div><div class="x adBox">Buy</div></article>', "story"),
        ("<article><p>cut off <a href='", "cut off"),
        ("", ""),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(PAGE % html if not html.endswith("'") else html) == text


def test_deeply_nested_pages_need_little_memory():
    tracemalloc.start()
    page = "<div class='a'>" * 50_000 + "<article>story</b></article>" + "</p></div>" * 50_000 + "x" * 2_000_000
    text = main_text.main_text(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "story" and peak < 40_000_000


def test_repeated_branches_go(spark):
    rows = [(i, "http://a.b/%d" % i, f"<div class='note'>Hello again</div><div class='t{i % 2}x'><p>Story {i}</p></div>") for i in range(8)]
    rows += [(20, None, None), (21, "http://c/", ""), (22, "http://c/", "<div class='note'>Hello again</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as dull", "2 as host")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"Story {i}" for i in range(8)} | {20: "", 21: "", 22: "Hello again"}
    assert main_text.extract_main_text(pages.limit(0)).columns == [*pages.columns, "text"]


def test_repeated_boxes_inside_articles_go(spark):
    article = "<article><h1>%s</h1><p>Told by %s</p><div class='k7'>Read us daily</div></article>"
    rows = [(i, f"http://a.b/{i}", article % (f"Story {i}", i)) for i in range(8)]
    rows += [(20 + i, f"http://copies.b/{i}", article % ("Same", "all")) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"Story {i}\n\nTold by {i}" for i in range(8)} | {20 + i: "Same\n\nTold by all\n\nRead us daily" for i in range(8)}

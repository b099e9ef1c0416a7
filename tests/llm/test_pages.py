"""Main text, URL verdicts and web archives on made-up pages."""

import base64
import hashlib
import time

import pytest

from claimlake.llm.html_text import extract_main_text, main_text
from claimlake.llm.url_reputation import domain_and_suffix, filter_urls, host_reputation, url_host
from claimlake.llm.warc import frames, parse_record, read_archive, read_frame, write_archive
from pyspark.sql import functions as F

PAGES = "page_id long, url string, html string"
LONG = "One, two and three words of a story, told at some length. " * 4


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain", "plain"),
    ("<nav><a href=x>Home</a></nav><article><h1>A&amp;B</h1><p>x <b>y</b>\n z<br>w<p>last</article><footer>f</footer>", "A&B\n\nx y z w\n\nlast"),
    (f"<div class=menu>m</div><div><p>{LONG}</p><p>Short.</p></div><div id='comments'><p>{LONG}</p></div><aside>s</aside>", f"{LONG.strip()}\n\nShort."),
    (f"<header>h</header><div><ul><li><a>{LONG}</a><li><a>b</a></ul></div><section><p>{LONG}</p></section><script>var t='</p>'</script>", LONG.strip()),
    (f"<div class='content-sidebar-wrap'><main><p>{LONG}</p></main><div class=sidebar>s</div></div>", LONG.strip()),
    (f"<div class='page has-sidebar'><div><p>{LONG}</p></div><div class=sidebar><p>s</p></div></div>", LONG.strip()),
    (f"<form action=x><article><p>{LONG}</p></article><form><label>Search</label></form></form>", LONG.strip()),
    (f"<div><p>{LONG}</p></div><div class=comments><article class=comment><p>{LONG}</p></article></div>", LONG.strip()),
    (f"<div><p>{LONG}</p></div><div class=comments><p>{LONG * 9}</p></div>", LONG.strip()),
    (f"<article><p>a <span class=ad>buy</span> b</p><p>{LONG}</p></article>", f"a\n\nb\n\n{LONG.strip()}"),
    (f"<div><h1>Title</h1><div class=body><p>{LONG * 9}</p></div><h2>More</h2><section>Short.</section><ul><li><a>x</a></ul></div>",
     f"Title\n\n{(LONG * 9).strip()}\n\nMore\n\nShort."),
    (f"<main><h1>Title</h1><article><p>{LONG}</p></article><ul><li><a href=x>Other</a></ul></main>", f"Title\n\n{LONG.strip()}"),
    ("<main><article><p>One.</p></article><article><p>Two.</p></article></main>", "One.\n\nTwo."),
    (f"<article><p>Start.</p><section class='related-work'><p>{LONG * 2}</p></section><div class=related><a href=x>{LONG * 2}</a></div></article>",
     f"Start.\n\n{(LONG * 2).strip()}"),
    (f"<div><h1>Title</h1><div><div>{LONG}</div></div></div>", f"Title\n\n{LONG.strip()}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>x" * 50_000 + "</i>" * 50_000).startswith("x\n\nx")
    assert time.process_time() - start < 20


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(None, None, None), (1, "u", "<p>a</p>"), (1, "u", "<p>a</p>")], PAGES)
    assert sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]


def test_rules_then_reputation(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/19", "http://x.org", "http://x.org?q=/", None, "no url", "http://bad.net/a#b/c", "http://good.net/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES)
    outcomes = spark.createDataFrame([("bad.net", True)] * 60 + [("good.net", False)] * 200 + [("good.net", None)], "host string, bad boolean")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    got = {r.page_id: tuple(r)[1:5] for r in filter_urls(pages, outcomes, rules).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/19", "example.org/en/1", "block"),
                   2: ("x.org", "", None, "allow"), 3: ("x.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("bad.net", "/a", None, "block"), 7: ("good.net", "/", None, "allow")}
    none = outcomes.limit(0)
    assert {r.verdict for r in filter_urls(pages, none, {}).collect()} == {"allow"}
    assert pages.select(url_host(F.lit("HTTP://ÄB.org:80"))).first()[0] == "Äb.org:80"


def test_registered_domains(spark):
    hosts = {"a.b.co.uk": ("b.co.uk", "co.uk"), "x.uk": ("x.uk", "uk"), "co.uk": ("co.uk", "co.uk"), "www.a.com:80": ("a.com", "com"),
             "10.0.0.1:8080": ("10.0.0.1", ""), "[::1]:80": ("[::1]", ""), "": ("", ""), "org": ("org", "org")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string").withColumns(domain_and_suffix(F.col("host")))
    assert {r.host: (r.domain, r.suffix) for r in table.collect()} == hosts


def test_reputation_by_plain_counting(spark):
    # Made-up labelled pages: one domain is mostly bad, and a new host of it has a single page.
    pages = {"a.bad.co.uk": (40, 50), "b.bad.co.uk": (18, 20), "new.bad.co.uk": (1, 1), "good.co.uk": (1, 90), "x.good.com": (0, 70), "y.good.com": (2, 40),
             "mixed.com": (12, 40), "new.com": (1, 1)}
    outcomes = [(h, i < bad) for h, (bad, n) in pages.items() for i in range(n)]

    def groups(level):
        out = {}
        for h, (bad, n) in pages.items():
            x, m = out.get(level(h), (0, 0))
            out[level(h)] = x + bad, m + n
        return out

    suffix = lambda h: "co.uk" if h.endswith("co.uk") else "com"
    domain = lambda h: ".".join(h.removesuffix("." + suffix(h)).split(".")[-1:] + [suffix(h)])
    above = {"": (sum(b for b, _ in pages.values()) + 0.5, len(outcomes) + 1)}
    for level, parent in (suffix, lambda g: ""), (domain, suffix), (lambda h: h, domain):
        found = {g: (x, n, (above[parent(g)][0] - x) / (above[parent(g)][1] - n)) for g, (x, n) in groups(level).items()}
        spread = sum((x - n * p) ** 2 - n * p * (1 - p) for x, n, p in found.values()) / sum(n * (n - 1) * p * (1 - p) for x, n, p in found.values())
        prior_pages = min(max(1 / spread - 1, 1), 1000) if spread > 0 else 1000
        above = {g: (x + p * prior_pages, n + prior_pages) for g, (x, n, p) in found.items()}
    share = {h: x / n for h, (x, n) in above.items()}
    got = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert {h: round(r.bad_share, 9) for h, r in got.items()} == {h: round(p, 9) for h, p in share.items()}
    for h, r in got.items():
        assert r.bad_at_least == pytest.approx(max(share[h] - 1.645 * (share[h] * (1 - share[h]) / (above[h][1] + 1)) ** 0.5, 0))
    urls = spark.createDataFrame([(i, f"http://{h}/", "") for i, h in enumerate(pages)], PAGES)
    blocked = {r.host for r in filter_urls(urls, spark.createDataFrame(outcomes, "host string, bad boolean"), {}).where("verdict = 'block'").collect()}
    # The new host is judged by its domain; one bad page elsewhere proves nothing.
    assert {"a.bad.co.uk", "b.bad.co.uk", "new.bad.co.uk"} <= blocked and not blocked & {"good.co.uk", "x.good.com", "y.good.com", "new.com"}


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 3_000_000, "<p>é</p>", "last\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(9 - i, "http://a b/", h) for i, h in enumerate(html)], PAGES)
    index = write_archive(pages, str(tmp_path / "out"))
    got = {r.record_id: r for r in read_archive(index).collect()}
    first = {h or "": min(9 - i for i, x in enumerate(html) if (x or "") == (h or "")) for h in html}
    for i, h in enumerate(html):
        r, data, own = got[f"urn:page:{9 - i}"], (h or "").encode(), first[h or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if own == 9 - i else ("revisit", f"urn:page:{own}"))
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    for row in index.collect():  # one record, by its place in its frame
        record, _ = parse_record(read_frame(row.file, row.frame_start, row.frame_size), row.offset)
        assert record["record_id"] == row.record_id
    for file, places in index.groupBy("file").agg(F.collect_set(F.struct("frame_start", "frame_size"))).collect():
        assert frames(file) == sorted(map(tuple, places))  # the file's own seek table
    assert read_archive(index).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
    small = write_archive(pages, str(tmp_path / "small"), least_bytes=5)
    assert {r.record_id for r in read_archive(small).where("refers_to is not null").collect()} == {"urn:page:9", "urn:page:6"}

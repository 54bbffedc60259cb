"""Operators on pages, URLs, captures and vectors, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm import revisits, top_scores, url_filter
from candlewick.llm.main_text import extract_text, main_text
from candlewick.llm.revisits import resolve_revisits


def test_main_text_leaves_out_the_page_around_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head &amp; shoulders</h1><p><b>First
      line,<br>and more.<p>Caf&#233;.</p><form><p>Name</p></form><ul><li>One<li>Two</ul></article>
    <section id="comments"><p>Nice, really nice, post!</p></section><footer>&copy; me</footer>"""
    assert main_text(page) == "Head & shoulders\nFirst line, and more.\nCafé.\nOne\nTwo"
    plain = "<body><ul><li><a href=x>Menu one</a></li></ul><div><h2>Title</h2><p>A long text, with commas, and stops. More of it.</p><p>End.</p></div>"
    assert main_text(plain) == "Title\nA long text, with commas, and stops. More of it.\nEnd."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav><p") == ""


def test_furniture_names_do_not_take_the_main_text_along():
    text = "<h1>Head</h1><p>A long text, with commas, and stops. More of it, and more.</p>"
    want = "Head\nA long text, with commas, and stops. More of it, and more."
    for name in ("content has-sidebar", "no-sidebar", "layout-sidebar-left"):
        assert main_text(f"<div class='{name}'><article>{text}</article><div class=sidebar>Hot, now.</div></div>") == want
        assert main_text(f"<div>Enable scripts, please.</div><div class='{name}'><main>{text}</main></div>") == want
        assert want in main_text(f"<body><div class='{name}'>{text}</div></body>")
    named = "<article><p>One, two, three, and four.</p><h2 id=related-work>Related work</h2><p class=notice>Mind <b class=alert>this</b>.</p></article>"
    assert main_text(named) == "One, two, three, and four.\nRelated work\nMind this."
    posts = "".join(f"<div class='row layout-menu'><p>Part {i}, of a text, in rows.</p></div>" for i in range(9))
    assert main_text(posts).count("\n") == 8
    # Made-up comments, more of them than text.
    thread = "<section id=comments>" + "<div><p>Nice, really nice, post!</p></div>" * 20 + "</section>"
    assert main_text(f"<article>{text}</article>{thread}") == main_text(f"<div>{text}</div>{thread}") == want


def test_path_ratios_choose_among_marked_articles():
    text = "<article><h1>Head</h1><p>A long text, with commas, and stops. More of it, and more.</p><p>End.</p></article>"
    assert main_text(f"<main>{text}<div><article><ul><li><a href=/2>Read this too</a></ul></article></div></main>") == (
        "Head\nA long text, with commas, and stops. More of it, and more.\nEnd.")


def test_main_text_beside_articles_is_found():
    text = "<h1>Head</h1>" + "<p>A long text, with commas, and stops. More of it, and more, until the very end.</p>" * 9
    want = main_text(f"<div>{text}</div>")
    assert want.count("\n") == 9
    teasers = "<section>" + "<article><h3><a href=/2>Read this too</a></h3><p>It is short</p></article>" * 4 + "</section>"
    assert main_text(f"<div>{text}</div>{teasers}") == main_text(f"{teasers}<div>{text}</div>") == want
    # Made-up comments, more of them than text.
    thread = "<section>" + "<article><p>Nice post, really, and thanks.</p></article>" * 50 + "</section>"
    assert main_text(f"<div>{text}</div>{thread}").startswith(want)
    assert main_text(f"<div>Legal text, which is long, and has, as such texts do, many, many commas.</div><article>{text}</article>").endswith(want)


def test_lists_and_tables_between_long_paragraphs_are_kept():
    long = "<p>" + "A long text, of many words, and more of them. " * 13 + "</p>"
    items = "<ul><li>Two eggs<li>Some salt<li>Oil</ul>"
    table = "<table><tr><th>Size<th>Price<tr><td>Small<td>3</table>"
    links = "<ul><li><a href=/a>First page</a><li><a href=/b>Second page</a></ul>"
    got = main_text(f"<body>{links}<div>{long}{items}{long}{table}{long}{links}{long}<h2>Needs</h2>{items}</div>{links}").split("\n")
    assert [line for line in got if len(line) < 99] == [
        "Two eggs", "Some salt", "Oil", "Size", "Price", "Small", "3", "First page", "Second page", "Needs", "Two eggs", "Some salt", "Oil"]
    assert main_text(f"{links}{long}{links}").count("\n") == 0
    assert main_text(links) == "First page\nSecond page"


def test_only_a_tag_that_the_page_was_cut_off_in_is_dropped():
    # Made-up pages, cut off on purpose.
    for end in ("<5% of cases, and more", "<", "< 5", "<= 5 &amp; more", "<5 <6"):
        assert main_text("<p>Under " + end) == "Under " + end.replace("&amp;", "&")
        assert main_text("<p>Under " + end + " <a href='x <5") == "Under " + end.replace("&amp;", "&")
    for end in ("<a href='x", "</p", "<!-- x", "<?xml"):
        assert main_text("<p>Under " + end) == "Under"


def test_every_page_row_gives_a_text(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (1, None, None, 1), (2, "u", "<p>é</p>", 2)], "page_id bigint, url string, html string, text int")
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_text(pages).collect()) == [(1, "", 0), (1, "", 0), (2, "é", 1)]


def test_the_longest_url_rule_wins(spark):
    want = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://x.net/a?b#c": ("x.net", "/a", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "http://x.org?fr/": ("x.org", "", None, "allow"),
        "x.net/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(want)), "page_id bigint, url string")
    model = url_filter.fit_urls(url_filter.labelled_by_terms(pages))
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_urls(pages, model).collect()}
    assert got == dict(enumerate(want.values()))


def test_url_trees_find_hosts_they_have_not_seen(spark):
    # Made-up hosts; blocked ones have digits and hyphens.
    urls = [(f"http://{'best-win-%d' % i if i % 3 == 0 else 'paper' + chr(97 + i % 26)}.com/{i}", i % 3 == 0) for i in range(600)]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    model = url_filter.fit_urls(labelled.filter(F.col("url") < "http://best-win-4"))
    assert model.trees is None  # only one kind of label
    seen, held_out = labelled.randomSplit([0.5, 0.5], seed=1)
    got = url_filter.fit_urls(seen).with_chance(url_filter.with_parts(held_out))
    assert got.filter((F.col("block_chance") > 0.5) != F.col("blocked")).count() == 0


def test_suffix_shares_cover_all_labelled_urls(spark):
    urls = [(f"http://h{i}.{'rare' if i % 100 == 0 else 'com'}/", i % 200 == 0 or i % 3 == 0) for i in range(1000)]
    model = url_filter.fit_urls(spark.createDataFrame(urls, "url string, blocked boolean"), rows=50)
    blocked = {suffix: [b for url, b in urls if url.endswith(f".{suffix}/")] for suffix in ("rare", "com")}
    assert {r["suffix"]: r["suffix_blocked"] for r in model.suffixes.collect()} == {
        suffix: (sum(b) + 1) / (len(b) + 2) for suffix, b in blocked.items()}


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(30)]  # ties
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")]), (960, []), (961, [float("inf")])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    got = top_scores.top_scores(top_scores.quantized(df), F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()
    vectors.append((960, [0.0] * 8))  # an empty vector scores like zeros
    ids = np.array([i for i, _ in vectors])
    x = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = []
    for q in [*range(0, 330, 20), 330]:
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        want += [(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_top_scores_of_large_components_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "CANDIDATE_ROWS", 50)  # several blocks
    rng = np.random.default_rng(6)
    for sizes in ([0.2, 2e4], [0.2, 1e6, 3e7], [0.2, 1e9, 1e20, 3e38]):
        v = (rng.uniform(-1, 1, (200, 6)) * rng.choice(sizes, (200, 1))).astype(np.float32)
        df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(v)], "vec_id bigint, embedding array<float>")
        got = top_scores.top_scores(top_scores.quantized(df), F.col("vec_id") % 20 == 0, k=9).orderBy("query_id", "rank").collect()
        x = [[math.floor(64 * a) for a in row] for row in v.tolist()]
        want = []
        for q in range(0, 200, 20):
            scores = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in range(200) if i != q)[:9]
            want += [(q, n + 1, i, -s if -2**63 <= -s < 2**63 else None) for n, (s, i) in enumerate(scores)]
        assert [tuple(r) for r in got] == want


def test_revisits_take_the_latest_earlier_response(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def row(i, url, hours, status, body, **headers):
        return (i, url, None if hours is None else t + dt.timedelta(hours=hours), status, [(k.replace("_", "-"), v) for k, v in headers.items()], body)

    captures = spark.createDataFrame([
        row(1, "http://a.com/x?b=1&a=2", 0, 200, "old", ETag='"1"', Content_Length="3", Age="0"),
        row(2, "http://a.com/x?b=1&a=2", 5, 200, "new", ETag='"2"'),
        row(3, "HTTP://A.com:80/x?a=2&b=1#f", 3, 304, None, etag='W/"1"', Content_Length="0", age="9"),
        row(4, "http://a.com/x?a=2&b=1", 9, 304, None, ETag='"1"'),
        row(5, "http://a.com/y", 9, 304, None),
        row(6, None, None, 304, None),
        row(7, "http://a.com/x?a=2&b=1", 5.1, 304, None),
    ], "record_id bigint, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, body string")
    got = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {i: (r["refers_to"], r["outcome"], r["body"]) for i, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (None, "no_original", None),
        6: (None, "no_original", None), 7: (2, "resolved", "new")}
    assert {(h["name"], h["value"]) for h in got[3]["headers"]} == {("Content-Length", "3"), ("etag", 'W/"1"'), ("age", "9")}


def test_only_a_schemes_own_port_is_left_out(spark):
    want = {"http://A.com:80/x": "http://a.com/x", "https://a.com:443": "https://a.com/", "http://a.com:443/x": "http://a.com:443/x", "https://a.com:80/": "https://a.com:80/"}
    urls = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r["url"]: r["page"] for r in urls.withColumn("page", revisits.canonical_url(F.col("url"))).collect()} == want
    none = spark.createDataFrame([], "record_id bigint, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, body string")
    assert revisits.resolve_revisits(none).count() == 0


def test_empty_tables_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_filter.judge_urls(pages, url_filter.fit_urls(url_filter.labelled_by_terms(pages))).count() == 0
    assert extract_text(pages).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert top_scores.top_scores(top_scores.quantized(vectors), F.col("vec_id") % 20 == 0).count() == 0


def test_deeply_nested_pages_take_seconds():
    # Made-up pages that close nothing.
    start = time.monotonic()
    assert main_text("<div>word, more. " * 100_000).count("\n") == 99_999
    assert main_text("<ul><li>item " * 50_000).count("item") == 50_000
    assert main_text("<p>A text, with more words. </b>" * 50_000).count("\n") == 49_999
    assert time.monotonic() - start < 60


def test_links_count_however_deep_their_text_lies():
    menu = "<div><a href=/x><b><i><u><s><span>All of our pages, and more pages</span></s></u></i></b></a></div>" * 9
    assert main_text(f"{menu}<section><p>The text itself, with some words. And more, of course.</p></section>").count("pages") == 0

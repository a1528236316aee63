"""Operators on pages and vectors, against plain Python over small made-up rows and delivered tables."""

import hashlib
import heapq
import html
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from clickmarts.llm import html_text, url_filter, vector_search, web_archive
from clickmarts.llm.components import connected_components

# A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookieNotice">We use cookies, as most sites do, for many reasons.</div>
<div><nav><ul><li><a href="/">Home</a></ul></nav><div class="content"><h1>Bread &amp; butter</h1>
<p>First&nbsp;one, with <a href="x">a link</a>,<br>and   more text to count.<p>Short.<ul><li>one<li>two</ul>
<form><p>Your name, please, here</p></form><div class="comments"><p>Nice post, thanks, really, very good.</p></div></div>
<div class="sidebar"><p>Other news, of today, and of yesterday.</p></div></div><footer>End</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it():
    assert html_text.main_text(PAGE) == "Bread & butter\nFirst one, with a link, and more text to count.\nShort.\none\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p><!-- open") == ""
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar">', "</div>"), ('<div class="elementor-widget elementor-widget-text"><div class="elementor-widget-container">', "</div></div>"),
    ('<form id="aspnetForm" action="./">', "</form>"), ('<form><div class="layout has-sidebar">', "</div></form>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_marked_wrappers_keep_the_article(start, end, tag):
    # Made-up pages: comments longer than the article, and a notice outside the wrapper.
    story = f"<{tag}><h1>Bread</h1><p>Flour, water, salt and time make a good loaf of bread.</p><p>Short.</p></{tag}>"
    comments = '<div class="comments">' + "<article><p>Nice, thanks, really, very, very good.</p></article>" * 5 + "</div>"
    notice = '<div class="cookies"><p>We use cookies, as most sites do, for many reasons.</p></div>'
    expected = "Bread\nFlour, water, salt and time make a good loaf of bread.\nShort."
    for page in (f"{notice}{start}<ul class='menu'><li>Home</ul>{story}{comments}{end}", f"{start}{story}{end}{notice}", f"{story}{comments}{notice}"):
        assert html_text.main_text(f"<html><body>{page}</body></html>") == expected
    assert html_text.main_text(f"{notice}{start}<article><h1>Bread</h1></article>{end}") == "Bread"


def test_article_spread_over_siblings_is_kept_whole():
    # A made-up page without article or main: one long part among short ones, at two levels.
    long = "Flour, water, salt and time make a good loaf of bread, as bakers know. " * 9
    page = f"""<body><div><a href="/">Home</a> <a href="/b">Bread</a></div><div class="menu">Menu</div><h1>Bread</h1>Bare text.
    <div><h2>Start</h2><p>Brief.</p><div><p>{long}</p><p>{long}</p></div><h3>Next</h3><div><h4>Oven</h4><p>Hot.</p></div><p>Wait.</p></div>
    <div><h2><a href="#">End</a></h2><p>Eat.</p></div><div class="related"><p>Other news, of today, and of yesterday.</p></div></body>"""
    assert html_text.main_text(page).split("\n") == [
        "Bread", "Bare text.", "Start", "Brief.", long.strip(), long.strip(), "Next", "Oven", "Hot.", "Wait.", "End", "Eat."]


LINE = "Flour, water, salt and time make a good loaf of bread, as bakers know."


@pytest.mark.parametrize("body, expected", [
    # Made-up pages: ids written from headings, a table with a telling name, and true surroundings inside the article.
    (f"""<article><h1>Bread</h1><p>{LINE}</p><h2 id="search">Search</h2><p>{LINE}</p><h2 id="sharing-data" class="menu">Sharing</h2>
     <section id="login"><h2>Login</h2><p>{LINE}</p></section><table class="share-price"><tr><td>12</td></tr></table>
     <div class="share-buttons"><a href="#">Share</a></div><div id="comments"><p>Nice, thanks, really, very good.</p></div></article>""",
     ["Bread", LINE, "Search", LINE, "Sharing", "Login", LINE, "12"]),
    (f"<div><article><h1>One</h1>{f'<p>{LINE}</p>' * 6}</article><article><h2>Two</h2><p>Short, but whole.</p></article></div>",
     ["One", *[LINE] * 6, "Two", "Short, but whole."]),
    (f"<header><h1>Site</h1></header><div class='post'><header><h1>Title</h1></header><p>{LINE}</p><p>{LINE}</p></div>", ["Title", LINE, LINE])])
def test_names_and_headers_do_not_cut_the_article(body, expected):
    page = f"<body><nav>Menu</nav>{body}<footer>End</footer></body>"
    assert html_text.main_text(page).split("\n") == expected


def test_delivered_pages_give_their_article(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    texts = html_text.page_texts(spark, folder).collect()
    assert sorted(r.page_id for r in texts) == sorted(pages)
    for row in texts:
        article = re.search("(?s)<article.*</article>", pages[row.page_id])
        words = set(re.findall(r"\w+", html.unescape(article[0]))) if article else set()
        assert row.n_chars == len(row.text) and (not article or row.text and set(re.findall(r"\w+", row.text)) <= words)
    empty = spark.read.parquet(f"{folder}/pages.parquet").limit(0).select(html_text.extract_main_text("html"))
    assert empty.count() == 0


def test_host_names_split_into_likely_words():
    costs = {"bread": 3.0, "butter": 3.0, "but": 2.0, "ter": 9.0, "and": 1.0}
    assert url_filter.split_name("breadandbutter", costs) == ["bread", "and", "butter"]
    assert url_filter.split_name("xybread", costs) == ["xy", "bread"] and url_filter.split_name("", costs) == []


def test_longest_rule_decides_and_others_are_judged(spark):
    urls = ["http://a.example.NET/en/1", "http://example.net/de/1", "https://x.org/fr/", "http://example.com/de/?q", "http://myexample.com/de/1", "http://a.net?x",
            "no scheme", "", None, "http://a.net", "x://net/"]
    pages = spark.createDataFrame([(k, url, "<p>example words</p>", "clash") for k, url in enumerate(urls)], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [rows[k].rule for k in range(len(urls))] == ["example.net/en/", "net/", "org/fr/", "example.com/de/", None, None, None, None, None, None, "net/"]
    assert [rows[k].verdict for k in range(4)] == ["allow", "block", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[8].host, rows[8].path) == ("a.example.net", "/en/1", "", "")
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_rare_words_split_host_names_too(spark):
    # Made-up pages: 50,000 words twice each, and the words of the last host once.
    common = " ".join(map("".join, itertools.islice(itertools.product("qxzjvkw", repeat=6), 50_000)))
    urls = ["http://bread.net/"] * 3 + ["http://plum.org/fr/"] * 3 + ["http://breadbutter"]
    pages = spark.createDataFrame([(k, url, [common, common, "bread butter"][k] if k < 3 else "") for k, url in enumerate(urls)], "page_id long, url string, html string")
    last = url_filter.judge_urls(pages).where("page_id = 6").first()
    assert last.verdict == "block" and last.block_score == pytest.approx(np.log(4 / 6) - np.log(1 / 6))


def test_url_model_matches_plain_counts(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    words = Counter(word for r in pages.collect() for word in re.findall("[a-z]+", re.sub("<[^>]*>", " ", r.html or "").lower()))
    costs, own = {word: math.log(words.total() / n) for word, n in words.items()}, set(url_filter.rule_pieces(url_filter.RULES))

    def tokens(row):
        pieces = [(kind, "0" if part.isdigit() else part.lower()) for kind, text in (("host", row.host), ("path", row.path)) for part in re.findall(r"[^\W\d_]+|\d+", text)]
        pieces = [(kind, part) for kind, part in pieces if f"{kind}:{part}" not in own]
        return [(kind, word) for kind, part in pieces for word in (url_filter.split_name(part, costs) if kind == "host" else [part])]

    seen = {verdict: Counter(token for r in rows.values() if r.rule and r.verdict == verdict for token in tokens(r)) for verdict in ("block", "allow")}
    sizes = {verdict: count.total() + len(seen["block"] | seen["allow"]) + 1 for verdict, count in seen.items()}
    urls = Counter(r.verdict for r in rows.values() if r.rule)
    for row in (r for r in rows.values() if not r.rule):
        score = math.log((urls["block"] + 1) / (urls["allow"] + 1)) + sum(
            math.log((seen["block"][token] + 1) / sizes["block"]) - math.log((seen["allow"][token] + 1) / sizes["allow"])
            for token in tokens(row) if token in seen["block"] or token in seen["allow"])
        assert row.block_score == pytest.approx(score, abs=1e-6) and (row.verdict == "block") == (row.block_score > 0)


def test_long_words_split_host_names():
    assert url_filter.split_name("internationalizationsbread", {"internationalizations": 9.0, "bread": 3.0}) == ["internationalizations", "bread"]


def test_runs_merge_like_a_heap():
    draw = np.random.default_rng(2)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((int(x),) for x in draw.integers(0, 20, draw.integers(0, 9))) for _ in range(count)]
        assert [runs[run][at] for run, at in web_archive.merge_runs(runs)] == list(heapq.merge(*runs))


def test_archives_give_back_every_payload(spark, data_root, scratch_dir):
    long = "WARC/1.1\r\n\r\né " * 200
    # Made-up pages with equal payloads, record marks inside payloads, and missing values.
    rows = [(1, "http://b.org/x", long), (2, "http://a.org/\r\nX: y", long), (2, "http://a.org/\r\nX: y", long), (3, None, None), (None, "http://a.org/", long), (4, "http://a.org/", "x"), (5, "http://a.org/", "x")]
    made = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "timestamp '2025-01-01 00:00:00' AS captured_at", "'clash' AS digest")
    web_archive.write_archives(made, f"{scratch_dir}/archive")
    got = web_archive.capture_histories(spark, f"{scratch_dir}/archive").collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    sha = {text: hashlib.sha1((text or "").encode()).hexdigest() for text in (long, "x", None)}
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == Counter(
        (page, len((text or "").encode()), sha[text], *(("revisit", 2) if text == long and page != 2 else ("response", None))) for page, _, text in rows)
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    captures = web_archive.archived_pages(spark, os.path.join(data_root, "sf0.001"))
    assert Counter((r.page_id, r.payload_digest) for r in captures.collect()) == Counter(
        (r.page_id, hashlib.sha1((r.html or "").encode()).hexdigest()) for r in pages.collect())


def test_large_payloads_have_files_of_their_own(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_RECORDS", [(100, 50), (1000, 2), (1 << 62, 1)])
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 7)
    made = spark.range(60).selectExpr("id AS page_id", "concat('http://a.org/', id % 9) AS url", "repeat(cast(id AS string), IF(id % 10 = 0, 2000, IF(id % 10 < 3, 200, 1))) AS html",
                                      "timestamp '2025-01-01 00:00:00' AS captured_at").coalesce(1)
    web_archive.write_archives(made, f"{scratch_dir}/sized")
    got = web_archive.capture_histories(spark, f"{scratch_dir}/sized").collect()
    files = {}
    for r in got:
        files.setdefault(r.archive, []).append(r.payload_bytes)
    assert sorted(r.page_id for r in got) == list(range(60)) and [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert all(len(sizes) == 1 for sizes in files.values() if max(sizes) >= 1000) and max(map(len, files.values())) > 2
    web_archive.write_archives(made.limit(0), f"{scratch_dir}/no-pages")
    assert web_archive.capture_histories(spark, f"{scratch_dir}/no-pages").count() == 0


def brute_force(vectors, every, count):
    usable = {}
    for vec_id, vector in vectors:
        if vec_id is not None and vector is not None and None not in vector and np.isfinite(vector).all() and any(vector):
            usable[vec_id] = min(usable.get(vec_id, vector), vector)
    rows = []
    for query in (q for q in usable if q % every == 0):
        scores = sorted((-float((np.array(usable[query]) * np.array(v)).sum()), i) for i, v in usable.items() if i != query and len(v) == len(usable[query]))
        rows += [(query, rank, i, pytest.approx(-score)) for rank, (score, i) in enumerate(scores[:count], 1)]
    return sorted(rows, key=lambda row: row[:2])


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(vector_search, "LEAF", 25)
    draw = np.random.default_rng(5)
    vectors = [(k, (draw.standard_normal(8) * draw.uniform(0.1, 3)).tolist()) for k in range(900)]
    vectors += [(1000 + k, vectors[3][1]) for k in range(60)]  # one vector many times
    vectors += [(2000, None), (2010, [0.0] * 8), (2020, [float("nan")] * 8), (2030, [1.0, None]), (None, [1.0] * 8), (2040, [1.0, 2.0]), (2041, [2.0, 1.0]), (10, [9.0] * 8)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors], "vec_id long, embedding array<double>, shard string")
    got = vector_search.nearest_vectors(table, every=10, count=7).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == brute_force(vectors, 10, 7)
    assert vector_search.nearest_vectors(table.limit(0), every=10).count() == 0


def test_relaxed_search_keeps_recall(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = {row[:3:2] for row in brute_force(vectors, 20, 20)}
    got = {(r.query_id, r.vec_id) for r in vector_search.embedding_neighbours(spark, folder).collect()}
    assert len(got & expected) >= 0.9 * len(expected)


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

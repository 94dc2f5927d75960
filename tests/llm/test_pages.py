"""Main text and verdicts of web pages."""

from __future__ import annotations

import html
import re
import time
from urllib.parse import urlsplit

from feedwright.llm.extraction import extract_pages, main_text
from feedwright.llm.queries import URL_RULES
from feedwright.llm.url_filter import Rule, judge_pages, spread_trust


def test_articles_are_extracted_whole(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    sources = {r.page_id: r.html for r in pages.collect()}
    for r in extract_pages(pages).collect():
        article = re.search(r"(?s)<article>(.*)</article>", sources[r.page_id])[1].replace("<br>", " ")
        parts = [re.sub(r"<[^>]*>", "", p) for p in re.split(r"</?(?:p|h1)>", article)]
        parts = [re.sub(r"\s+", " ", html.unescape(p)).strip() for p in parts]
        assert r.text == "\n\n".join(p for p in parts if p)


def test_page_furniture_is_left_out():
    page = (
        "<html><head><title>t</title></head><body><div id='nav-bar'><a href=/>home</a></div>"
        "<div class=content><h2>Head</h2><p>One, two &amp; three.<p>Four\n five.<ul><li>item one<li>item two</ul></div>"
        "<div class='user-comments'>Nice, very nice, I like it, really, yes, so much.</div>"
        "<form>Your name, please</form><script>var a = '<p>no</p>';</script><footer>us</footer>"
    )
    assert main_text(page) == "Head\n\nOne, two & three.\n\nFour five.\n\nitem one\n\nitem two"


def test_text_beside_the_best_container_stays():
    long = "Some words, then more words, and again some words that fill the line. " * 8
    short = "A closing thought of one sentence."

    def texts(*parts):
        return "\n\n".join(p.strip() for p in parts)

    nested = f"<h1>Title</h1><p>{short}</p><div>{f'<p>{long}</p>' * 5}</div>"
    for outer in ("article", "div"):
        assert main_text(f"<body><{outer}>{nested}</{outer}></body>") == texts("Title", short, *[long] * 5)
    items = f"<p>{short}</p><ul>{f'<li>{long}</li>' * 6}</ul><blockquote><p>{short}</p></blockquote>"
    assert main_text(f"<div>{items}</div>") == texts(short, *[long] * 6, short)
    uneven = f"<section>{f'<p>{long}</p>' * 6}</section><section><h2>End</h2><p>{short}</p></section>"
    assert main_text(f"<div>{uneven}</div>") == texts(*[long] * 6, "End", short)
    menu = "<ul><li><a href=/a>One page</a></li><li><a href=/b>Other page</a></li></ul>"
    assert main_text(f"<body>{menu}<h1><a href=/t>Title</a></h1><div><p>{long}</p></div>") == texts("Title", long)


def test_wrappers_of_the_article_stay():
    line = "Some words, then more words, and again some words that fill the line."
    article = f"<h1>Title</h1><p>{line}</p><p>{line}</p>"
    want = f"Title\n\n{line}\n\n{line}"
    assert main_text(f"<html><head><title>t</title><meta charset=utf-8><body>{article}</body></html>") == want
    for wrapper in ("div class='content has-sidebar'", "div id='search-results'", "form action='/'"):
        end = wrapper.split()[0]
        inner = f"{article}<div class=sidebar>Other things</div>"
        assert main_text(f"<body><{wrapper}>{inner}</{end}><p></p></body>") == want
        long = f"<article>{article}</article><div class=comments>{f'<p>{line}</p>' * 4}</div>"
        assert main_text(f"<body><{wrapper}>{long}</{end}></body>") == want


def test_long_comments_are_left_out():
    line = "Some words, then more words, and again some words that fill the line."
    comments = f"<div id=comments>{f'<article class=comment><p>{line}</p></article>' * 5}</div>"
    for name in ("article", "div"):
        assert main_text(f"<body><{name}><p>{line}</p></{name}>{comments}</body>") == line


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain &lt;text&gt;"), (4, "<nav>menu</nav>"), (5, "<p>open <b>bold"), (6, "<" * 50)]
    got = {r.text: r.page for r in extract_pages(spark.createDataFrame(rows, "text long, html string")
           .withColumnRenamed("text", "page")).collect() if r.text}
    assert got == {"plain <text>": 3, "open bold": 5, "<" * 50: 6}


def test_rules(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = judge_pages(pages, URL_RULES).collect()
    assert len(rows) == pages.count()
    for r in rows:
        parts = urlsplit(r.url)
        assert (r.host, r.path) == (parts.netloc.lower(), parts.path)
        fitting = [
            x for x in URL_RULES
            if (r.host == x.host or r.host.endswith("." + x.host)) and r.path.startswith(x.path)
        ]
        best = max(fitting, key=lambda x: len(x.host + x.path), default=None)
        assert r.rule == (best and best.host + best.path)
        assert best is None or r.verdict == best.verdict


def test_verdicts_follow_links(spark):
    link = '<a class="x" href="https://{}/p">x</a>'.format
    rows = [
        (1, "http://good.org/a", link("friend.net") + link("friend.net")),
        (2, "https://bad.com/a", ""),
        (3, "https://friend.net/b", "<a href='/inner'>y</a>"),
        (4, "https://fan.net/c", link("BAD.com")),
        (5, "https://alone.net", None),
        (6, None, link("bad.com")),
        (7, "no url", ""),
        (8, "HTTP://Good.ORG?x=://y", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.com", "")]
    got = {r.page_id: (r.host, r.path, r.verdict) for r in judge_pages(pages, rules).collect()}
    assert got == {
        1: ("good.org", "/a", "allow"), 2: ("bad.com", "/a", "block"), 3: ("friend.net", "/b", "allow"),
        4: ("fan.net", "/c", "block"), 5: ("alone.net", "", "allow"), 6: ("", "", "allow"), 7: ("", "", "allow"),
        8: ("good.org", "", "allow"),
    }
    assert judge_pages(pages.filter("false"), rules).count() == 0


def test_unrelated_hosts_do_not_change_verdicts(spark):
    link = '<a href="https://{}/">x</a>'.format
    rows = [("https://a.net/", link("b.net")), ("https://b.net/", link("bad.com")), ("https://bad.com/", "")]
    rows += [(f"https://h{i}.org/", "") for i in range(3000)]
    pages = spark.createDataFrame(rows, "url string, html string")
    judged = judge_pages(pages, [Rule("allow", "org", "/"), Rule("block", "bad.com", "/")])
    assert {r.host for r in judged.filter("verdict = 'block'").collect()} == {"a.net", "b.net", "bad.com"}


def test_distrust_reaches_distant_hosts(spark):
    chain = [(str(i), str(i + 1), 1) for i in range(45)]
    links = spark.createDataFrame(chain, "source string, target string, pages long")
    seeds = spark.createDataFrame([("45", 0.0, 1.0)], "host string, good double, bad double")
    rows = spread_trust(links, seeds).collect()
    assert len(rows) == 46 and all(r.distrust > 0 for r in rows)


def test_trust_matches_power_iteration(spark):
    import numpy as np

    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 2), ("c", "a", 1), ("d", "a", 5)]
    seeds = [("a", 1.0, 0.0), ("b", 0.0, 0.5), ("e", 0.25, 0.0)]
    names = "abcde"
    w = np.zeros((5, 5))
    for s, t, n in edges:
        w[names.index(s), names.index(t)] = n
    forward = w / np.maximum(w.sum(1, keepdims=True), 1)
    backward = (w / np.maximum(w.sum(0, keepdims=True), 1)).T
    good, bad = np.array([1, 0, 0, 0, 0.25]), np.array([0, 0.5, 0, 0, 0])
    trust, distrust = good * 0.15, bad * 0.15
    for _ in range(200):
        trust, distrust = 0.15 * good + 0.85 * trust @ forward, 0.15 * bad + 0.85 * distrust @ backward
    rows = spread_trust(
        spark.createDataFrame(edges, "source string, target string, pages long"),
        spark.createDataFrame(seeds, "host string, good double, bad double"),
    ).collect()
    assert len(rows) == 5
    for r in rows:
        i = names.index(r.host)
        assert abs(r.trust - trust[i]) < 1e-3 and abs(r.distrust - distrust[i]) < 1e-3


def test_ids_made_from_headings_are_no_roles():
    # Article made up for the test.
    parts = "".join(
        f'<section id="{i}"><h2 id="{i}">About {i}</h2><p>{"Some words on the subject. " * 8}</p></section>'
        for i in ("related-work", "search-trees", "market-share", "share")
    )
    page = f'<main><article>{parts}</article><div id="comment-list"><p>First!</p></div><div id="site-footer">Imprint</div></main>'
    text = main_text(page)
    for name in ("related-work", "search-trees", "market-share"):
        assert f"About {name}" in text
    assert text.count("Some words on the subject.") >= 24
    assert "First!" not in text and "Imprint" not in text


def test_time_grows_with_broken_pages():
    def seconds(page):
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    for part in ('<p><a href="x>open quote</a></p>', "<font>text <b>x</i></u>", "<font><p>text</p>", "<div class='ad'><p>text</p>"):
        assert seconds(f"<article>{part * 16_000}") < 12 * seconds(f"<article>{part * 4_000}") + 0.2

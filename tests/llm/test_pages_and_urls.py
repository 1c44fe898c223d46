"""Text extraction on layouts not trained on, and URL lists against a plain day-by-day lookup."""

import datetime as dt
import random

from shoplens.llm import extraction, url_lists


def test_main_text_of_new_layouts(spark):
    # Made-up pages.
    body = "This is the first part of a story that goes on for some time, with commas and all. " * 3
    page = (f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><div class='cookie-banner'>We use cookies.</div>"
            f"<nav><a href=/>Home</a></nav><article><h1>A  story</h1><p>{body}<p>Fish &amp; <b>ch</b>ips.</p></article>"
            f"<section id=comments><p>Nice story, I liked it.</p></section><footer>&copy; 2020</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div"), (5, "u", "<!-- x --><style>p{}</style>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in extraction.extract_text(pages, extraction.fit_extraction()).collect()}
    assert got[1].text == f"A story {' '.join(body.split())} Fish & chips." and got[1].n_chars == len(got[1].text)
    assert [got[i].text for i in (2, 3, 5)] == ["", "", ""]
    assert extraction.extract_text(pages.where("false"), extraction.fit_extraction()).count() == 0


def test_a_head_may_lack_its_end_tag():
    # Made-up pages.
    head, body = "<html><head><meta charset=utf-8><title>t</title><style>p{}</style>", "<p>A story.</p><p>Its end.</p>"
    whole = [(b.text, b.features) for b in extraction.page_blocks(f"{head}</head><body>{body}")]
    assert [text for text, _ in whole] == ["A story.", "Its end."]
    assert [(b.text, b.features) for b in extraction.page_blocks(f"{head}<body>{body}")] == whole
    for start in ("", "<img src=x>", "<b></b>", "<div></div>"):
        assert [b.text for b in extraction.page_blocks(head + start + body)] == ["A story.", "Its end."]
    assert [b.text for b in extraction.page_blocks(f"{head}Plain text")] == ["Plain text"]


def test_layouts_are_labelled_right():
    model = extraction.fit_extraction()
    for page in extraction.labelled_pages():
        blocks = extraction.page_blocks(page)
        assert extraction.main_blocks(model, blocks) == [b.is_main for b in blocks]


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    day = dt.date(2024, 1, 1)
    entries = [("a", "bad.example.org", day, "block"), ("a", "bad.example.org", day + dt.timedelta(5), None),
               ("b", "bad.example.org/good/", day + dt.timedelta(2), "allow"), ("b", "example.net", day, "allow"),
               ("a", "Example.NET", day, "block"), ("a", None, day, "block"), ("a", "x.org", None, "block")]
    urls = [(1, "http://www.bad.example.org/x?q", 0), (2, "https://BAD.example.org:80/good/page", 1), (3, "https://bad.example.org/good/page", 3),
            (4, "http://bad.example.org/", 5), (5, "http://notbad.example.org/", 1), (6, "http://u@a.example.net#f", 9), (7, None, 1),
            (8, "no url", 1), (9, "http://x.org", 1), (1, "http://www.bad.example.org/x?q", 0)]
    captures = spark.createDataFrame([(i, u, day + dt.timedelta(d), "kept") for i, u, d in urls],
                                     "page_id long, url string, fetched_on date, note string")
    lists = spark.createDataFrame(entries, "list_name string, pattern string, dated date, verdict string")
    got = sorted((r.page_id, r.verdict) for r in url_lists.judge_urls(captures, lists).collect())
    assert got == [(1, "block"), (1, "block"), (2, "block"), (3, "allow"), (4, None), (5, None), (6, "block"), (7, None), (8, None), (9, None)]
    assert url_lists.judge_urls(captures.where("false"), lists).count() == 0


def test_urls_match_a_plain_lookup_and_keep_other_columns(spark):
    rng, day = random.Random(5), dt.date(2024, 1, 1)
    hosts = ["a.org", "www.a.org", "b.a.org", "c.net"]
    entries = {(f"list{rng.randrange(2)}", p, day + dt.timedelta(rng.randrange(9))): rng.choice(["block", "allow", None])
               for p in [*hosts, "org", "a.org/x", "www.a.org/x/y"] for _ in range(4)}
    captures = [(f"http://{rng.choice(hosts)}/{rng.choice(['', 'x/1', 'x/y/2', 'z'])}", day + dt.timedelta(rng.randrange(10)), i, "old", i)
                for i in range(200)]

    def verdict(url, fetched_on):
        found = []
        for name, pattern in {e[:2] for e in entries}:
            host, _, page = url.removeprefix("http://").partition("/")
            matches = f"{host}/{page}".startswith(f"{pattern}/") if "/" in pattern else f".{host}".endswith(f".{pattern}")
            past = [(dated, v) for (n, p, dated), v in entries.items() if (n, p) == (name, pattern) and dated <= fetched_on]
            if matches and past and max(past, key=lambda x: x[0])[1]:
                found.append((len(pattern), max(past, key=lambda x: x[0])[1], name, pattern))
        return max(found)[1:] if found else (None,) * 3

    # The captures have columns that the result also has, or that could be used on the way.
    table = spark.createDataFrame(captures, "url string, fetched_on date, decision long, verdict string, salt long")
    lists = spark.createDataFrame([(*e, v) for e, v in entries.items()], "list_name string, pattern string, dated date, verdict string")
    got = {r.decision: (r.verdict, r.list_name, r.pattern) for r in url_lists.judge_urls(table, lists).collect()}
    assert got == {i: verdict(url, on) for url, on, i, _, _ in captures}

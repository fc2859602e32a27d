import re

from cohortkit.llm import url_filters as urls


def own_rule(url):
    """The longest fitting rule, stated plainly: (host, path, rule, allowed)."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.allow


def test_every_page_gets_its_longest_rule(spark, sf001):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    rows = urls.page_verdicts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for row in rows:
        host, path, rule, allowed = own_rule(pages[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert rule is None or row.verdict == ("allow" if allowed else "block")


def test_aliases_follow_their_group(spark):
    link, meta = '<link rel="canonical" href="{}">', '<META http-equiv=refresh content="0; url={}">'
    rows = [
        (1, "http://a.net/x", None), (2, "https://shop.example.org/a", link.format("http://a.net/x")),
        (3, "http://www.shop.example.org/a/?utm_source=f#top", None), (4, "http://c.example.org/c", meta.format("//shop.example.org/a")),
        (5, "http://b.net/x", None), (6, "http://d.example.org/d", link.format("http://b.net/x")),
        (7, "http://news.example.net/en/1", link.format("http://d.example.org/d")), (8, "http://lone.example.org/", ""),
        (9, None, link.format("http://a.net/x")), (10, "no address", None), (None, "HTTP://A.NET/q?x#y", "x"), (10, "no address", None),
        (11, "http://example.com", link.format("/de/1")), (12, "http://example.com/de/1", None), (13, "http://a.net", None),
    ]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id bigint, url string, html string, address string, rule int")
    found = [(r.page_id, r.verdict) for r in urls.judged(pages, urls.page_links(pages)).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "block"), (2, "block"), (3, "block"), (4, "block"), (5, "block"), (6, "allow"), (7, "allow"), (8, "allow"),
        (9, "allow"), (10, "allow"), (10, "allow"), (None, "block"), (11, "block"), (12, "block"), (13, "allow")], key=str)
    assert urls.judged(pages.limit(0), urls.page_links(pages.limit(0))).count() == 0


def verdicts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.verdict for r in urls.judged(pages, urls.page_links(pages)).collect()}


def test_rules_count_for_linked_addresses_that_are_not_pages(spark):
    link = '<link rel="canonical" href="{}">'
    assert verdicts(spark, [
        (1, "https://shop.example.org/a", link.format("http://a.net/x")), (2, "http://www.shop.example.org/a/", None),
        (3, "http://b.example.org/b", link.format("http://c.example.org/c")), (4, "http://c.example.org/c", link.format("http://b.net/x")),
        (5, "http://d.example.org/d", link.format("http://b.net/x")), (6, "http://d.example.org/d?ref=1", link.format("http://example.net/en/1")),
        (7, "http://example.com/?next=http://a.net/x", link.format("/in?next=http://a.net/x")),
    ]) == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert verdicts(spark, [(3, "http://b.example.org/b", link.format("http://c.example.org/c")),
                            (4, "http://c.example.org/c", link.format("http://b.net/x"))]) == {3: "block", 4: "block"}


def test_targets_are_resolved_against_the_page(spark):
    page, meta = "http://Example.com/de/x/page?a=1", '<meta http-equiv="refresh" content="0; url={}">'
    targets = {
        "index.html": "/de/x/index.html", "./b/": "/de/x/b/", "../a": "/de/a", "../../../c/.": "/c/", "..": "/de/", "?id=3": "/de/x/page?id=3",
        "/en/../de/1": "/de/1", "/in?next=http://a.net/../x": "/in?next=http://a.net/../x", "b?to=/../x": "/de/x/b?to=/../x",
    }
    rows = [(n, page, meta.format(to)) for n, to in enumerate([*targets, "mailto:me", "http://b.net/./x"])]
    pages = spark.createDataFrame([*rows, (90, "http://example.com", meta.format("de/1")), (91, "no address", meta.format("a"))],
                                  "page_id bigint, url string, html string")
    assert sorted(r.target for r in urls.page_links(pages).collect()) == sorted(
        [f"http://example.com{to}" for to in targets.values()] + ["http://b.net/x", "http://example.com/de/1"])
    assert verdicts(spark, [(1, "http://example.com", meta.format("de/1"))]) == {1: "block"}

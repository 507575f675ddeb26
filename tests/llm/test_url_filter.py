from __future__ import annotations

import re

import pytest

from tickwire.llm import queries
from tickwire.llm.url_filter import UrlRule, judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def expected(url: str | None) -> tuple[str, str, str | None, str | None]:
    parts = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL) if url and "://" in url else None
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


ODD = [None, "", "no scheme", "://", "http://org", "http://org/", "HTTP://A.ORG/x", "http://borg/", "http://example.org/es/", "http://example.org/es",
       "http://www.example.org/en/12?q#f", "http://example.org/EN/1", "http://x.com/fr/a://b.org/", "http://a?b/c", "http://É.com/de/\nx", "http://org.com/",
       "http://user@org:80/", "http://x.net/shop/cart/1", "http://x.net/" + "a/" * 50_000, "http://x.casino/"]


def check(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = expected(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), urls[r["page_id"]]
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_equals_trying_every_rule(spark, request, folder):
    tables = request.getfixturevalue(folder)
    check(queries.page_verdicts(spark, tables).collect(),
          {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()})


def test_odd_urls(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string")
    rows = judge_urls(pages, queries.SITE_RULES).collect()
    check(rows, dict(enumerate(ODD)))
    assert [r["page_rule"] for r in rows[-3:]] == ["*/cart/", None, "*.casino/"]
    assert judge_urls(pages.limit(0), queries.SITE_RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, [], []).collect()} == {"allow"}


def test_tokens_that_a_fitting_url_must_hold():
    assert UrlRule("example.org/en/1", "block").tokens() == {"example", "org", "en"}
    assert UrlRule("*/shop*cart/", "block").tokens() == set()
    assert UrlRule("*/a-b/", "block").tokens() == {"a", "b"}


def test_words_in_host_names(spark):
    blocked = {"casino-win.example.com/a": "casino", "m.free-bets.example.com": "bets", "WWW.Cheap-Pills.example.com/": "pills",
               "blog.adult-x.example.net/a?b": "adult", "poker.example.net:80/": "poker", "my-xxx": "xxx"}
    passed = ["essex.example.net/", "alphabet.example.com/", "example.net/free-bets", "example.com/a.casino-b", "pokers.example.net/"]
    pages = spark.createDataFrame([(f"http://{url}",) for url in [*blocked, *passed]], "url string")
    found = {r["url"][7:]: (r["verdict"], r["page_rule"]) for r in judge_urls(pages, []).collect()}
    assert found == {url: ("block", word) for url, word in blocked.items()} | dict.fromkeys(passed, ("allow", None))

"""Judge URLs by pattern rules that are looked up by a literal token.

Each rule is filed under the one of its literal tokens that is rarest in the URLs at hand.
The tokens of a URL fetch the rules filed under them, and only those run their regular
expressions. Rules without a literal token are tried on every URL.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, then a path prefix: ``example.org/es/`` fits that host and its
    subdomains where the path starts with ``/es/``. ``*`` stands for any characters; a pattern
    that begins with it may start anywhere."""

    pattern: str
    verdict: str

    def regex(self) -> str:
        free = self.pattern.startswith("*")
        body = ".*".join(re.escape(part) for part in self.pattern.lstrip("*").split("*"))
        return (".*" if free else r"(?:[^/]*\.)?") + body

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL holds whole: none that touches a ``*`` or the open end."""
        low = self.pattern.lower()
        return {m[0] for m in _TOKEN.finditer(low)
                if (m.start() == 0 or low[m.start() - 1] != "*") and low[m.end():m.end() + 1] not in ("", "*")}


@dataclass(frozen=True)
class HostWordRule(UrlRule):
    """``pattern`` is a word in lower case that fits where it stands whole in the host, between
    dots, hyphens or the host's ends: ``casino`` fits ``casino-win.example.com``."""

    def regex(self) -> str:
        return rf"(?:[^/]*[.-])?{re.escape(self.pattern)}(?=[.:/-]|\Z)"

    def tokens(self) -> set[str]:
        return set(_TOKEN.findall(self.pattern))


# Paths that hold no prose worth training on: log-in and shop pages, feeds, adult and betting
# sites; then words in the names of betting sites, adult sites and pill shops.
PAGE_RULES = (*(UrlRule(pattern, "block") for pattern in (
    "*/login/", "*/signup/", "*/cart/", "*/checkout/", "*/wp-admin/", "*/cgi-bin/", "*/feed/",
    "*/casino/", "*/porn/", "*/xxx/", "*.xxx/", "*.casino/", "*.porn/")), *(HostWordRule(word, "block") for word in (
    "casino", "casinos", "bet", "bets", "betting", "gambling", "poker", "jackpot", "slots", "sportsbook",
    "adult", "porn", "porno", "xxx", "sex", "nude", "nudes", "escort", "escorts", "camgirls", "hentai",
    "pill", "pills", "viagra", "cialis", "levitra", "tramadol", "xanax")))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for a URL without ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for ``url_host``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    after = F.split(url, "://", 2)
    return F.coalesce(F.regexp_extract(F.get(after, F.lit(1)), "^([^/?#]*)([^?#]*)", group), F.lit(""))


class RuleIndex:
    """Compiled rules by token; ``counts`` tells how many URLs hold each token."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always: list = []
        for rank, rule in enumerate(rules):
            entry = (len(rule.pattern), -rank, re.compile(rule.regex(), re.DOTALL), rule)
            token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default=None)
            (self.always if token is None else self.by_token[token]).append(entry)

    def candidates(self, target: str) -> Iterator:
        yield from self.always
        for token in set(_TOKEN.findall(target.lower())):
            yield from self.by_token.get(token, ())

    def best(self, target: str) -> UrlRule | None:
        """The longest pattern that fits; of equally long ones the first given."""
        fitting = (entry for entry in self.candidates(target) if entry[2].match(target))
        return max(fitting, key=lambda entry: entry[:2], default=(None,))[-1]


def _token_counts(targets: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """URLs that hold each of the rules' tokens: at most one row for each such token.

    The tokens are broadcast: they are no more than the rules, which the caller holds in a list.
    """
    tokens = sorted(set().union(*(rule.tokens() for rule in rules)))
    if len(tokens) < 2:
        return {}
    wanted = targets.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    held = targets.select(F.explode(F.array_distinct(F.split(F.lower("target"), "[^a-z0-9]+"))).alias("token"))
    return dict(held.join(F.broadcast(wanted), "token").groupBy("token").count().collect())


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], page_rules: Sequence[UrlRule] = PAGE_RULES,
               url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``page_rule``.

    The longest of ``rules`` that fits a URL decides and is named in ``rule``. Where none fits,
    the longest fitting one of ``page_rules`` decides, then ``default``. A null URL, or one
    without ``://``, has an empty host and path and gets the default. Columns of ``pages`` with
    the new names are replaced; all other columns and repeated rows are kept.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    target = F.concat("host", "path")
    counts = _token_counts(split.select(target.alias("target")), [*rules, *page_rules])
    sites, layouts = RuleIndex(rules, counts), RuleIndex(page_rules, counts)

    @F.pandas_udf("rule string, page_rule string, verdict string")
    def judge(targets: pd.Series) -> pd.DataFrame:
        rows = []
        for target in targets:
            site = sites.best(target)
            layout = None if site else layouts.best(target)
            decided = site or layout
            rows.append((site and site.pattern, layout and layout.pattern,
                         decided.verdict if decided else default))
        return pd.DataFrame(rows, columns=["rule", "page_rule", "verdict"])

    judged = split.withColumn("rule", judge(target))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "page_rule": F.col("rule.page_rule"),
                               "rule": F.col("rule.rule")})

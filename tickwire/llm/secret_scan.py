"""Find credentials in documents with a trigram index over the whole corpus.

Each rule's regular expression gives a Boolean query on trigrams that all of its matches hold.
The index has the postings of just those trigrams. Intersecting them leaves few candidate
documents for each rule, and only there does its expression run. A rule without mandatory
trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.expressions import described, let, match_spans, named_spans, no_spans
from tickwire.llm.staging import new_name, stage
from tickwire.llm.trigrams import ANY, condition, trigram_query, trigrams


@dataclass(frozen=True)
class SecretRule:
    """``keep`` tells which matches are secrets; the others are passed over."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    SecretRule("assign", _ASSIGNED + "[A-Za-z0-9+/_.=-]+", lambda match: F.length(
        F.regexp_extract(match, f"^{_ASSIGNED}([A-Za-z0-9+/_.=-]+)$", 1)) >= 12),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", "[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def postings(docs: DataFrame, wanted: Sequence[str], doc_id: str, text: str) -> DataFrame:
    """``trigram`` and ``doc`` for each of the wanted trigrams that a lower-cased text holds."""
    held = let(F.lower(text), lambda body: F.filter(
        F.array(*map(F.lit, wanted)), lambda trigram: F.contains(body, trigram)))
    return docs.select(F.col(doc_id).alias("doc"), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule], doc_id: str, text: str) -> DataFrame:
    """``doc`` and the ``rules`` whose trigram queries it satisfies, where there are any."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({t for query in queries.values() for t in trigrams(query)})
    held = postings(docs, wanted, doc_id, text).groupBy("doc").agg(F.collect_set("trigram").alias("trigrams"))
    passed = F.array_compact(F.array(*(
        F.when(condition(query, lambda t: F.array_contains("trigrams", t)), F.lit(kind))
        for kind, query in queries.items())))
    return held.select("doc", passed.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
                 doc_id: str = "doc_id", text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``into``: for each kind of secret its spans in the text.

    A span has its start and end in code points, the end exclusive. A null text has none.
    Documents that share an id, or have none, share their candidates, and each is then searched
    itself, so repeated rows and all further columns are kept.
    """
    indexed = [rule for rule in rules if trigram_query(rule.pattern) != ANY]
    found = new_name(docs, "candidate")
    if indexed:
        own = stage(candidates(docs, indexed, doc_id, text), "secret-candidates").select(
            F.struct("doc", "rules").alias(found))
        docs = docs.join(own, F.col(doc_id).eqNullSafe(F.col(found)["doc"]), "left")
    spans = [(match_spans(F.col(text), rule.pattern, rule.keep) if rule not in indexed else
              F.when(F.array_contains(F.col(found)["rules"], rule.kind),
                     match_spans(F.col(text), rule.pattern, rule.keep))) for rule in rules]
    return docs.withColumn(into, F.struct(*(
        F.coalesce(own, no_spans()).alias(rule.kind) for own, rule in zip(spans, rules)))).drop(found)


def described_secrets(secrets: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans of the given kinds, by start, then kind as listed."""
    return described(F.sort_array(F.concat(*(
        named_spans(secrets[kind], kind, rank) for rank, kind in enumerate(kinds)))))

"""Find personal data, and the words that would still reveal it once it is gone.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Each
value that recurs in the corpus is then an entity to protect. A term's pointwise mutual
information with the entity, as a share of the entity's own information, tells how far the
term gives it away: 1 means that seeing the term is as good as seeing the entity. Terms at or
above ``DISCLOSURE`` are removed from the documents that hold the entity.

Terms count where they stand near the entity, on its own line or on those around it. The counts
are of distinct texts: a contact block on many pages tells, exact copies of one page don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.expressions import (SPANS, described, let, match_spans, named_spans, no_spans)
from tickwire.llm.staging import new_name, stage

DISCLOSURE = 0.9
MIN_TEXTS = 3
NEARBY = 100  # characters before and after an entity

# Possessive quantifiers and the look-behinds keep these linear on long runs; \\G lets a match
# start right where the last one ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BASE_KINDS = tuple(_PATTERNS)
_TERM = r"\p{L}{3,}"


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_card(match: Column) -> Column:
    return let(F.translate(match, " -", ""), lambda digits: F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))


def _is_phone(match: Column) -> Column:
    return F.length(F.translate(match, "+ ().-", "")).between(8, 15)


_CHECKS = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}


def _values(line: Column) -> Column:
    """The distinct pieces of personal data in a line."""
    def of(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all(line, F.lit(pattern), F.lit(0))
        return F.filter(found, _CHECKS[kind]) if kind in _CHECKS else found

    return F.array_distinct(F.concat(*(of(kind, pattern) for kind, pattern in _PATTERNS.items())))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _without_values(text: Column) -> Column:
    for pattern in _PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    return text


def _mentions(text: Column) -> Column:
    """``entity`` and the text ``beside`` it, for each piece of personal data in a text.

    What stands beside it ends at the next value of its kind and holds whole words only.
    """
    def of(kind: str, pattern: str) -> Column:
        def beside(gaps: Column, at: Column) -> Column:
            before = F.regexp_replace(F.right(F.concat(F.lit(" "), F.get(gaps, at)), F.lit(NEARBY)), r"^\p{L}+", "")
            after = F.regexp_replace(F.left(F.concat(F.get(gaps, at + 1), F.lit(" ")), F.lit(NEARBY)), r"\p{L}+$", "")
            return F.concat_ws(" ", before, after)

        found = let(F.split(text, pattern, -1), lambda gaps: F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda value, at: F.struct(value.alias("entity"), beside(gaps, at).alias("beside"))))
        return F.filter(found, lambda mention: _CHECKS[kind](mention["entity"])) if kind in _CHECKS else found

    return F.concat(*(F.when(F.regexp_like(text, F.lit(pattern)), of(kind, pattern)).otherwise(
        F.array().cast("array<struct<entity:string,beside:string>>")) for kind, pattern in _PATTERNS.items()))


def revealing_terms(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE,
                    min_texts: int = MIN_TEXTS) -> DataFrame:
    """``entity``, ``term`` and ``share`` of each term that gives an entity away.

    Both must stand together in at least ``min_texts`` distinct texts; fewer say nothing.
    """
    place = F.xxhash64(text).alias("place")
    mentions = stage(docs.select(place, F.explode(_mentions(F.col(text))).alias("mention")).select("place", "mention.*"),
                     "personal-data-mentions")
    recurring = mentions.groupBy("entity").agg(F.count_distinct("place").alias("n_entity")).where(F.col("n_entity") >= min_texts)
    together = stage(
        mentions.join(recurring, "entity")
        .select("entity", "n_entity", "place", F.explode(_terms(_without_values(F.col("beside")))).alias("term")).distinct()
        .groupBy("entity", "n_entity", "term").agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= min_texts), "terms-beside-personal-data")
    if together.isEmpty():
        return together.select("entity", "term", F.lit(None).cast("double").alias("share"))
    # Counted before the join: that meets each term once, not once for every text that has it.
    known = (docs.select(place, F.explode(_terms(F.col(text))).alias("term"))
             .groupBy("term").agg(F.approx_count_distinct("place").alias("n_term")))
    total = docs.agg(F.approx_count_distinct(F.xxhash64(text))).first()[0]
    information = F.log(F.lit(float(total)) / F.col("n_entity"))
    share = F.log(F.col("n_both") * total / (F.col("n_entity") * F.greatest("n_term", "n_both"))) / information
    return together.join(known, "term").where(information > 0).select(
        "entity", "term", share.alias("share")).where(F.col("share") >= disclosure)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "personal",
                       disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with a struct column ``into``: spans by kind, and those of revealing terms.

    The kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``. A span has its start and
    end in code points, the end exclusive. A null text has none. Rows that share an id, or have
    none, count as parts of one document: a term is removed from all of them. Repeated rows and
    further columns are kept.
    """
    revealing = stage(revealing_terms(docs, text, disclosure, min_texts), "revealing-terms")
    held = docs.select(F.col(doc_id).alias("doc"), F.explode(_values(F.col(text))).alias("entity"))
    terms = new_name(docs, "terms")
    own = stage(held.join(revealing, "entity").groupBy("doc").agg(
        F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms")), "documents-to-sanitise")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(terms)["terms"], F.lit(r")(?!\p{L})"))
    spans = {kind: match_spans(F.col(text), pattern, _CHECKS.get(kind)) for kind, pattern in _PATTERNS.items()}
    spans["term"] = F.when(F.col(terms).isNotNull(), match_spans(F.col(text), pattern))
    return docs.join(own.select(F.struct("*").alias(terms)), F.col(doc_id).eqNullSafe(F.col(terms)["doc"]), "left").withColumn(
        into, F.struct(*(F.coalesce(own, no_spans()).cast(SPANS).alias(kind) for kind, own in spans.items()))).drop(terms)


def described_personal(personal: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of all spans, by kind, then start."""
    return described(F.concat(*(named_spans(personal[kind], kind) for kind in kinds or [*BASE_KINDS, "term"])))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as ``[email]``, and revealing terms
    removed. Of spans that overlap, the one that starts first is replaced."""
    personal = new_name(docs, "personal")
    found = find_personal_data(docs, doc_id, text, into=personal, **options)
    spans = F.sort_array(F.concat(*(
        named_spans(F.col(personal)[kind], kind, rank) for rank, kind in enumerate([*BASE_KINDS, "term"]))))

    def step(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(
            span["end"].alias("at"), F.concat(state["text"], F.substring(
                F.col(text), state["at"] + 1, span["start"] - state["at"]), label).alias("text")))

    cleaned = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda state: F.concat(
        state["text"], F.substring(F.col(text), state["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, cleaned).otherwise(F.col(text))).select(*docs.columns)

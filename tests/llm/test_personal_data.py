from __future__ import annotations

import hashlib
import re

import pytest

from tickwire.llm import queries
from tickwire.llm.personal_data import find_personal_data, revealing_terms, sanitise


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def base_spans(text: str | None) -> list[list[str]]:
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if keep(m)]
            for kind, (pattern, keep) in rules.items()]


# Addresses and numbers below are made up for these tests.
ODD = [None, "", "a@b.c@d.e", "a@b.c_d@e.f x", "..@a.b. \U0001f600é me+x@mail.example.com.", "1.2.3.4.5.6.7.8", "1.2.3.999 0001.2.3.4",
       "4111 1111-1111 1111", "4111 1111 1111 1112", "41111111111111111111", "+1 (499) 555-6503 x +12", "++49 30 1234567", "@" * 3000,
       "a" * 200_000 + "@", "1" * 5000, "x.y.z@" + "a." * 20_000 + "b", "+1" + "(" * 500 + "2345678", "00000000000000000000001.2.3.4",
       "9999999999999.1.1.1", "a@b\nc@d.e", "1-1 1-1 1", "+1\n2345678"]


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        expected = base_spans(texts[r["doc_id"]])
        joined = ",".join(sum(expected, []))
        assert r["spans"].startswith(joined), (r["doc_id"], joined, r["spans"])
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == list(map(len, expected))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_spans_equal_a_plain_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    check(queries.document_personal_data(spark, tables).collect(), texts)


def test_odd_texts(spark, scratch):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    check(queries.document_personal_data(spark, scratch).collect(), dict(enumerate(ODD)))


def test_terms_that_give_an_entity_away_are_removed(spark):
    rows = [(i, f"write to zofia{i % 2}@example.com or ask Kowalska, number {chr(97 + i) * 4}") for i in range(6)]
    rows += [(100 + i, f"write or ask for number {chr(97 + i % 26)}{chr(97 + i // 26)}x and so on") for i in range(300)]
    docs = spark.createDataFrame(rows + [(None, "Kowalska alone stays")], "doc_id long, text string")
    found = {(r["entity"], r["term"]) for r in revealing_terms(docs, disclosure=0.8).collect()}
    assert found == {(f"zofia{i}@example.com", "kowalska") for i in range(2)}
    texts = {r["doc_id"]: r["text"] for r in sanitise(docs, disclosure=0.8).collect()}
    assert texts[0] == "write to [email] or ask , number aaaa"
    assert texts[100] == rows[6][1] and texts[None] == "Kowalska alone stays"


def test_contact_blocks_give_names_away(spark):
    # Made-up pages: each is a text of its own, but the contact lines are the same on all.
    block = "Zofia Kowalska\n+1 (499) 555-6503\noffice"
    docs = spark.createDataFrame([(i, f"page {chr(97 + i) * 3} on boats\n{block}") for i in range(5)]
                                 + [(9 + i, "copied once Brandt 4.3.2.1") for i in range(5)]
                                 + [(100 + i, f"page on boats, office {i}") for i in range(300)], "doc_id long, text string")
    assert {(r["entity"], r["term"]) for r in revealing_terms(docs).collect()} == {
        ("+1 (499) 555-6503", "zofia"), ("+1 (499) 555-6503", "kowalska")}
    assert sanitise(docs).where("doc_id = 0").first()["text"] == "page aaa on boats\n \n[phone]\noffice"


def test_columns_and_rows_are_kept(spark):
    docs = spark.createDataFrame([(1, "a@b.c", 5, "x"), (1, "a@b.c", 5, "x"), (None, None, None, None)],
                                 "doc_id long, text string, terms int, personal string")
    assert [sorted(map(str, f(docs).columns)) for f in (find_personal_data, sanitise)] == [sorted(docs.columns)] * 2
    assert sanitise(docs).count() == 3
    assert find_personal_data(docs.limit(0)).count() == 0


def test_terms_are_counted_before_they_are_joined(spark, capsys):
    # Made-up contact lines. A join with the texts' terms would give a row for every text that has one.
    docs = spark.createDataFrame([(i, f"{chr(97 + i) * 4} write to Zofia zofia@example.com") for i in range(5)], "doc_id long, text string")
    revealing_terms(docs).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"(?:Join|Product) ", plan)) == 1

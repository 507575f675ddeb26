from __future__ import annotations

import random

import pytest

from tickwire.llm.line_dedup import dedup_lines, find_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[start:], b[start:]
    return rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:] or rest_a == rest_b


def expected(texts: list[str | None], min_chars: int) -> list[list[int]]:
    """Every line against all earlier ones."""
    seen, out = [], []
    for text in texts:
        own = []
        for at, line in enumerate(text.split("\n") if text is not None else []):
            if len(line) >= min_chars:
                if any(within_one_edit(line, other) for other in seen):
                    own.append(at)
                seen.append(line)
        out.append(own)
    return out


def found(spark, texts, min_chars):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["repeated"] for r in find_repeated_lines(docs, min_chars=min_chars).orderBy("doc_id").collect()]


@pytest.mark.parametrize("lengths", [(5, 9, 40), (700, 2000)])
def test_equals_comparing_all_pairs(spark, lengths):
    pick = random.Random(1)
    base = ["".join(pick.choices("abé\U0001f600", k=length + pick.randrange(3))) for length in lengths for _ in range(4)]

    def changed(line: str) -> str:
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(line) + 1)
            line = line[:at] + pick.choice(["", "x", "a"]) + line[at + pick.randrange(2):]
        return line

    texts = ["\n".join(changed(pick.choice(base)) for _ in range(pick.randrange(1, 6))) for _ in range(25 * len(lengths))]
    assert found(spark, texts, 3) == expected(texts, 3)


def test_odd_rows(spark):
    line = "a line that is long enough to count"
    rows = [(1, None, "x"), (2, "", "x"), (3, f"{line}\nshort\nshort", "x"), (3, f"{line}\nshort\nshort", "x"),
            (4, f"{line}!\nshort\n", "y"), (5, line, "z"), (None, f"{line}\nof its own, and quite a different one", None), (6, "b" * 100_000, "x"),
            (7, "b" * 60_000 + "c" + "b" * 39_999, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, numbers string")
    out = sorted(((r["doc_id"] or 0, (r["text"] or "")[:30]) for r in dedup_lines(docs).collect()))
    # The row without an id comes first in order, so it keeps the line.
    assert out == [(0, line[:30]), (1, ""), (2, ""), (3, "short\nshort"), (3, "short\nshort"), (4, "short\n"), (6, "b" * 30)]
    assert dedup_lines(docs).columns == docs.columns
    assert dedup_lines(docs.limit(0)).count() == 0

"""Personal data: spans against Python's regular expressions, and texts full of values."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from emporium.llm import personal_data

DOCUMENTS = "doc_id bigint, text string"
BASE = "array<struct<start:int,rank:int,end:int,kind:string>>"
VALUES = "array<struct<start:int,end:int,value:string,before:string>>"
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def spans_by_format(text: str) -> list[tuple[int, int, str]]:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, expression) in enumerate(FORMATS.items())
        for m in re.finditer(expression, text)
        if holds(kind, m[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_formats_equal_regular_expressions_on_random_texts(spark):
    chance = random.Random(5)
    # Made-up fragments, joined at random so that matches touch and overlap.
    parts = ["a@b.c", "x.y", "@", ".", "-", "+", " ", "(", ")", "é", "😀", "\n", "0", "7", "10.0.0.1", "256.1.1.1",
             "4111111111111111", "4111 1111 1111 1111", "+49 (30) 1234-5678", "55", "token=", "k9"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(1500)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.start, s.end, s.kind) for s in row.base] == spans_by_format(texts[row.doc_id]), texts[row.doc_id]


@pytest.mark.parametrize("block", [1, 128])
def test_values_know_the_first_span_they_overlap(spark, monkeypatch, block):
    monkeypatch.setattr(personal_data, "BLOCK", block)
    chance, rows = random.Random(7), []
    for number in range(300):
        base, values = [], []
        for rank, kind in enumerate(("email", "ip", "card", "phone")):
            cuts = sorted(chance.sample(range(60), 2 * chance.randint(0, 5)))
            base += [(a, rank, b, kind) for a, b in zip(cuts[::2], cuts[1::2])]
        cuts = sorted(chance.sample(range(60), 2 * chance.randint(0, 8)))
        values = [(a, b, f"v{a}", "") for a, b in zip(cuts[::2], cuts[1::2])]
        rows.append((number, sorted(base), values))
    frame = spark.createDataFrame(rows, f"row int, base {BASE}, values {VALUES}")
    marked = frame.select("base", "values", personal_data.with_base_kinds(F.col("values"), F.col("base")).alias("m"))
    for row in marked.collect():
        expected = [
            (v.start, v.end, v.value, next((b.kind for b in row.base if b.start < v.end and b.end > v.start), None))
            for v in row["values"]
        ]
        assert [(v.start, v.end, v.value, v.base_kind) for v in row.m] == expected


def test_one_text_with_a_hundred_thousand_values(spark):
    line = 'user{0}@mail.example 10.0.0.7 key = "{0:016x}" '  # made-up values
    text = "".join(line.format(0xABCDEF0123 + i) for i in range(34_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], DOCUMENTS))
    hidden = found.crossJoin(spark.createDataFrame([(text,)], "text string")).select(
        F.size("base").alias("n"), F.size("spans").alias("m"), personal_data.redacted(F.col("text"), F.col("spans")).alias("t")
    ).first()
    assert (hidden.n, hidden.m) == (68_000, 102_000)
    assert hidden.t == '[EMAIL] [IP] key = "[SECRET]" ' * 34_000


def test_hidden_spans_equal_a_walk_over_the_text(spark):
    chance, rows = random.Random(3), []
    for _ in range(60):
        text = "".join(chance.choices("ab é😀\n", k=chance.choice([0, 5, 4096, 4097, 20_000])))
        places = sorted(chance.randrange(len(text)) for _ in range(chance.randint(0, 30))) if text else []
        rows.append((text, [(a, 0, min(len(text), a + chance.randint(1, 3000)), "email") for a in places]))
    frame = spark.createDataFrame(rows, f"text string, spans {BASE}")
    for row in frame.select("text", "spans", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect():
        at, kept = 0, ""
        for s in row.spans:
            if s.start >= at:
                kept += row.text[at : s.start] + "[EMAIL]"
            at = max(at, s.end)
        assert row.t == kept + row.text[at:]

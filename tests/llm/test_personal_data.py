"""Personal data is found as the plain patterns find it, and with it the terms that give it away.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from logweave.llm.personal_data import find_personal_data, generalise_personal_data, patterned_spans, revealing_terms

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id bigint, text string, row string, spans string"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    checks = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
              "card": lambda s: 13 <= len(d := re.sub("[ -]", "", s)) <= 19 and luhn(d),
              "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15}
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if checks[kind](m[0])]


def test_patterns_agree_with_the_plain_ones():
    rng = random.Random(8)
    pieces = ["a", "@", ".", "b.c", "é", " ", "-", "1", "12", "255", "256", "007", "+1", "(", "4111111111111111", "4111 1111-1111 1111", "_%", "x@y.zz", "9.8.", "7.255"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(30_000)]
    found = [patterned_spans(text) for text in texts]
    assert found == [plain_spans(text) for text in texts]
    assert {span[0] for spans in found for span in spans} == set(PLAIN)


def test_very_long_texts_take_linear_time():
    for text in ("1" * 3_000_000, "1 " * 1_000_000, "a.@" * 1_000_000, "a@b.c" * 1_000_000, "+1(" * 1_000_000, "1.2." * 1_000_000):
        patterned_spans(text)


def corpus() -> list[tuple]:
    rng = random.Random(4)
    filler = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    # Zorblatt stands beside one address only; "the" beside all of them and everywhere else.
    rows = [f"{filler(20)} the Zorblatt ann@corp.example {filler(20)}" for _ in range(6)]
    rows += [f"{filler(20)} the mail{i}@corp.example {filler(20)}" for i in range(20)] + [f"{filler(30)} the {filler(9)}" for _ in range(200)]
    rows += [f"{filler(8)} zorblatt {filler(3)}", None, "", "unique words beside bob@corp.example here"]
    return [(i, text, "x", "y") for i, text in enumerate(rows + rows[-1:] * 50)]


def test_a_name_that_goes_with_one_address_is_marked_everywhere(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert {r["term"] for r in revealing_terms(docs).collect()} == {"zorblatt"}
    found = {r["doc_id"]: [tuple(s) for s in r["personal_data"]] for r in find_personal_data(docs, keep=["doc_id"]).collect()}
    for doc_id, text, *_ in corpus():
        names = [("term", *m.span()) for m in re.finditer("(?i)zorblatt", text or "")]
        assert found[doc_id] == plain_spans(text or "") + names
    shown = {r["doc_id"]: r for r in generalise_personal_data(docs).collect()}
    assert "the [TERM] [EMAIL] w" in shown[0]["text"] and shown[0]["row"] == "x"
    assert shown[227]["text"] is None and shown[228]["text"] == ""


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "call +1 (377) 555-0271", None, None)] * 2, SCHEMA)
    assert [[tuple(s) for s in r["personal_data"]] for r in find_personal_data(docs, keep=["doc_id"]).collect()] == [[("phone", 5, 22)]] * 2
    assert find_personal_data(docs.limit(0), keep=["doc_id"]).collect() == []

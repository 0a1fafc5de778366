"""The secret scan against its rules stated plainly, and what its grammars add.

All credentials are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest

from stratolake.llm import secret_scan

ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def by_rule(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    code = lambda n, among=DIGITS: "".join(draw.choices(among, k=n))
    word = lambda: "".join(draw.choice(["ber", "an", "tion", "sto", "ri", "gen"]) for _ in range(7))
    texts = [f"é {word()} Secret: 'zx_{code(24)}' and {word()}" for _ in range(300)]
    texts += [f"{word()} {word()} {code(16, '0123456789')}" for _ in range(300)]
    texts += [f"key AKIA{code(16).upper()} {code(40, '0123456789abcdef')}" for _ in range(50)]
    texts += ["token:token:abcdefgh", "token = short", "ſecret=abcdefgh", "AKIAAKIA0123", "AKIA" * 9, "a" * 24, "PASSWORD=" + "é", None, "", "api_key" + " " * 9 + "=x.y/z+=-"]
    texts += [f"left here: zx_{code(24)}.", f"left here: {word()}{word()}"]
    return texts


def test_rules_find_what_their_statement_finds_and_grammars_add_like_tokens(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (3, texts[3], None, None)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, spans string, start int").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id or 0]
        assert [tuple(s) for s in r.spans if s.kind != "format"] == by_rule(text)
        learned = [text[s.start : s.end] for s in r.spans if s.kind == "format"]
        assert len(learned) == (r.doc_id == len(texts) - 2) and all(t.startswith("zx_") for t in learned)


def test_tables_without_credentials_have_no_spans(spark):
    docs = spark.createDataFrame([(1, "averyveryverylongword"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in secret_scan.scan(docs).selectExpr("doc_id", "size(spans)").collect()} == {(1, 0), (2, 0)}
    assert secret_scan.scan(docs.where("false")).count() == 0


def test_compatible_states_are_merged_and_others_kept():
    draw = random.Random(1)
    grammar = secret_scan.Automaton("ab" + "".join(draw.choices("xyz", k=draw.randint(5, 30))) for _ in range(2_000))
    reached, waiting = {0}, [0]
    while waiting:
        for state in grammar.next[waiting.pop()].values():
            if state not in reached:
                reached.add(state)
                waiting.append(state)
    assert len(reached) < 12
    assert grammar.log_likelihood("abxyzxyz") > grammar.log_likelihood("bxyzxyzx") + 5
    assert grammar.log_likelihood("ab" + "zyx" * 4) > grammar.log_likelihood("ab" + "aba" * 4) + 20

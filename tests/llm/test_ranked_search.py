"""Ranked search against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stratolake.llm import ranked_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, rank int, score double, item string"


def words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").translate(SMALL)))


def by_brute_force(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counted = [(key, words(text)) for key, text, *_ in docs if key is not None]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    having = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        ranked = []
        for key, c in counted:
            score = 0
            for word, times in words(text).items():
                if c[word]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * having[word] + 1)))
                    score += times * weight * (1000000000 * c[word] // (1000 * c[word] + 12 * (75 + 25 * c.total() * n // total)))
            if score > 0:
                ranked.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    """Texts that share passages with the items, many copies, capitals, accents, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.7))}" for _ in range(400)] + ["Ägypten", "ÉTÉ", "Mill", " x"]
    docs = [(i, draw.choice([" ", ", ", "-"]).join(draw.choices(vocabulary, k=draw.choice([3, 30, 300]))), 1, 1.0, "x") for i in range(300)]
    docs += [(1000 + i, docs[7][1], None, None, None) for i in range(100)]
    docs += [(2000, None, 1, 1.0, "x"), (2001, "", 1, 1.0, "x"), (2002, "?!", 1, 1.0, "x"), (None, docs[7][1], 1, 1.0, "x"), docs[3]]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(20)]
    items += [(50, docs[7][1]), (50, docs[9][1]), (None, docs[11][1]), (51, None), (52, "unheard of")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [4_000_000, 800])
def test_the_best_documents_are_those_of_brute_force(spark, texts, monkeypatch, item_bytes):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    docs, items = texts
    found = ranked_search.search(spark.createDataFrame(docs, SCHEMA).repartition(4), spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(docs, items, 7)


def test_empty_tables_give_no_rows(spark, texts):
    docs, items = spark.createDataFrame(texts[0], SCHEMA), spark.createDataFrame(texts[1], "item_id long, text string")
    assert ranked_search.search(docs.where("false"), items).count() == ranked_search.search(docs, items.where("false")).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART", 10)
    text = "Some words, and averyveryverylongone again "
    assert [w.decode() for part in ranked_search.words(text.encode()) for w in part] == [w.lower() for w in WORD.findall(text)]

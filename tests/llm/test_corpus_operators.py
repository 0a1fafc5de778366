"""The corpus operators on small rows, against brute force, exact round trips and known answers.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.llm import (
    byte_bpe, grace_dedup, interleaving, license_scan, link_trust, order_minhash, quality_divergence,
    temperature_mix, toxicity, window_dedup,
)
from stratolake.llm.components import components

WORDS = ["the", "river", "runs", "past", "old", "mills", "and", "quiet", "fields", "where", "grain", "was", "kept"]
SCHEMA = "doc_id long, text string, lang string, source string, digest string, shard int, epoch string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.randint(0, 99)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, an empty and a long text, a repeated row, clashing columns."""
    passage, base = prose(1, 60), prose(2, 300)
    near = base.split()
    near[100] = "changed"
    texts = [base, base.replace(" ", "\n  "), " ".join(near), f"{prose(3, 40)} {passage} {prose(4, 30)}", f"{passage}\t{prose(5, 80)}"]
    texts += [None, "", " ", "short text", prose(6, 20_000), passage, passage]
    rows = [(i, t, "en", "a" if i % 3 else None, "x", 7, "y") for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, "b", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        window_dedup.without_repeats(none), order_minhash.near_groups(none), interleaving.interleave(none.drop("text")),
        temperature_mix.mix(none, F.length("text")), quality_divergence.judge(quality_divergence.measure(none)),
        grace_dedup.copy_groups(none), link_trust.judge_urls(pages, []), license_scan.scan(none.withColumn("path", F.lit("a/b"))),
    ):
        assert result.count() == 0


def test_repeated_passages_are_cut_as_brute_force_cuts_them(docs):
    found = {(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in window_dedup.without_repeats(docs).collect()}
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    first: dict = {}
    for key, words in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), key)
    expected = set()
    for key, words in rows:
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if key is not None and first[tuple(words[i : i + 50])] < key:
                gone[i : i + 50] = [True] * 50
        expected.add((key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert found == expected


def test_windows_are_numbered_as_their_words_are_equal(monkeypatch):
    monkeypatch.setattr(window_dedup, "SLICE", 7)
    draw = random.Random(8)
    strings = [" ".join(draw.choices(["a", "b"], k=draw.randint(5, 30))).encode() for _ in range(40)]
    numbers, owners, places = window_dedup.number_windows(strings, 5)
    windows = [tuple(t.split()[i : i + 5]) for t in strings for i in range(len(t.split()) - 4)]
    assert [tuple(strings[o].split()[i : i + 5]) for o, i in zip(owners, places)] == windows
    assert len(set(zip(numbers.tolist(), windows))) == len(set(windows)) == len(set(numbers.tolist()))


def test_long_texts_of_one_word_stay_small_in_memory():
    """Two documents of two million equal words; their windows are compared, but never held as strings."""
    import resource

    text = b"no " * 2_000_000 + b"no"
    rows = [(7, 2, 1, 11, 0, text, 0), (7, 2, 2, 12, 0, text + b" no", 0)]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = list(window_dedup.settle(rows, 50))
    assert (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) < 600_000
    assert [r[:4] for r in found if r[4] is None] == [(2, 12, 0, 2_000_001 - 49 + 1)]
    assert [r[:4] for r in found if r[4]] == [(1, 11, 0, 2_000_001 - 49)]


def test_exact_copies_form_groups_and_one_row_of_each_stays(docs, monkeypatch):
    groups = grace_dedup.copy_groups(docs).collect()
    assert len(groups) == docs.count()
    assert len({r.digest for r in groups}) == sum(r.kept for r in groups) == grace_dedup.unique_rows(docs).count()
    assert {r.keep_key for r in groups if r.key in (0, 1, None)} == {0}
    assert {r.key: r.group_size for r in groups}[11] == 2


def test_buckets_that_do_not_fit_are_spilled_and_merged_alike(docs, monkeypatch):
    monkeypatch.setattr(grace_dedup, "TABLE_BYTES", 2_000)
    rows = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("d"), F.lit(1).cast("long").alias("n")).toArrow()
    buckets = grace_dedup.Buckets(["doc_id", "text", "d", "n"])
    once = list(buckets.merge_passing(rows.to_batches(2)))
    merged = [r for b in buckets.merge_all(once) for r in b.to_pylist()]
    assert sum(r["n"] for r in merged) == docs.count()
    assert len({r["d"] for r in merged}) == len(merged)


def test_near_copies_share_a_group(docs):
    groups = {r.doc_id: r for r in order_minhash.near_groups(docs).collect()}
    assert groups[2].group_id == groups[1].group_id == 0 and not groups[2].kept
    assert groups[3].group_id == 3 and groups[8].group_id == 8 and groups[9].kept
    assert set(order_minhash.without_near_copies(docs).columns) == set(docs.columns)


def test_copies_of_an_absent_text_are_grouped_as_brute_force_groups_them(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK", 40)
    base, texts = prose(7, 300).split(), []
    for i in range(200):
        words, draw = list(base), random.Random(i)
        for at in draw.sample(range(300), 4):
            words[at] = f"edit{draw.random()}"
        texts.append(" ".join(words))
    hashes = [order_minhash.shingles(order_minhash.word_hashes(t.encode()), order_minhash.SHINGLE) for t in texts]
    buckets = [set(order_minhash.sketches(h).tolist()) for h in hashes]
    group = list(range(200))
    for i in range(200):
        for j in range(i):
            if group[i] != group[j] and buckets[i] & buckets[j] and order_minhash.aligned_similarity(hashes[i], hashes[j]):
                least, other = sorted((group[i], group[j]))
                group = [least if g == other else g for g in group]
    found = order_minhash.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))


def test_alignment_counts_shingles_in_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.aligned_similarity(a, a) == 1
    assert order_minhash.aligned_similarity(a, np.roll(a, 50)) == 0
    assert order_minhash.aligned_similarity(a, np.delete(a, 3)) == pytest.approx(0.99)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    found = dict(map(tuple, components(links).distinct().collect()))
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"))
    placed = interleaving.interleave(rows, shards=8).toPandas()
    assert placed.groupby("shard").size().between(125, 126).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    shares = placed.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1)).max() <= 2


def test_mixture_keeps_every_document_and_the_repetition_limit(spark):
    rows = spark.range(2200).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "big").otherwise("small").alias("source"))
    mixed = temperature_mix.mix(rows, F.lit(10), max_epochs=2.5).toPandas()
    assert mixed.doc_id.nunique() == 2200
    sizes = mixed.groupby("source").size()
    assert sizes["big"] == 2000 and 495 <= sizes["small"] <= 505


def test_quality_counts_and_verdicts(spark):
    good = " ".join(["The river and the mill of the town was old in that year"] * 1) + " "
    plain = [(i, " ".join(random.Random(i).choices(["the", "of", "and", "to", "river", "mill", "town", "stone"], k=150)), "en") for i in range(20)]
    odd = [(90, " ".join(f"{w}###" for w in plain[0][1].split()), "en"), (91, good * 10, "en"), (92, None, None), (93, "a b\n\na b\nc", "xx")]
    rows = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_divergence.judge(quality_divergence.measure(rows)).collect()}
    assert all(found[i].kept for i in range(20)) and not found[90].kept and not found[90].base_failed
    assert found[91].base_failed and found[91].n_repeat_words == 130 and found[90].n_symbols == 450
    assert found[92].n_words == 0 and found[92].base_failed
    assert (found[93].n_dup_lines, found[93].word_chars, found[93].n_words) == (1, 5, 5)


def test_bpe_merges_lowest_ranks_first_and_decodes_to_the_text(spark, tmp_path):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"aa": 257, b"abc": 258, b"aaaa": 259, b" a": 260}
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {r}\n" for t, r in ranks.items()))
    assert byte_bpe.read_ranks(str(path)) == ranks
    texts = ["aaab abc", None, "", "é🙂 \n\t x", "a" * 50_001]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect()}
    # In both pieces "ab" has the lowest rank, so " a" is never merged.
    assert found[0].ids == [257, 256, 32, 258] and found[1].ids == []
    assert all(bytes(found[i].decoded).decode() == (t or "") for i, t in enumerate(texts))


def test_toxic_words_are_learned_with_their_variants(spark):
    rows = [(f"{prose(i, 30)} {'grumblewort' if i % 4 == 0 else 'pleasant'} {prose(i + 500, 9)}", int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    tests = [(0, f"{prose(900, 30)} grumblewort"), (1, f"{prose(901, 30)} grumbl-ewort"), (2, prose(902, 30)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert min(scores[0], scores[1]) > max(scores[2], scores[3], scores[4])
    assert scores[0] >= 0.5 > scores[2]


def test_insults_are_learned_from_bags_of_sentences_and_found_with_spaces_between_letters(spark):
    """The insult words are made up. Only one sentence of a toxic text holds one."""
    insults = ["grumblewort", "snollygast"]
    rows = [(". ".join([prose(i, 12), f"{prose(i + 900, 4)} {insults[i % 8 // 4] if i % 4 == 0 else 'pleasant'}", prose(i + 500, 9)]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    tests = [f"{prose(900, 30)} {' '.join(w)} {prose(901, 9)}" for w in insults] + [f"{prose(902, 30)} a b c", prose(903, 30)]
    tests = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    scores = [r.score for r in toxicity.score(tests, model).orderBy("doc_id").collect()]
    assert min(scores[:2]) >= 0.5 > max(scores[2:])


def test_a_model_without_labels_gives_equal_scores(spark):
    none = toxicity.train(spark.createDataFrame([], "text string, label int"))
    texts = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert len({r.score for r in toxicity.score(texts, none).collect()}) == 1
    assert toxicity.score(texts.where("false"), none).count() == 0


def test_longest_rule_wins_and_distrust_follows_links_back(spark):
    link = '<a href="https://{}/x">x</a>'.format
    pages = [(1, "http://BAD.net/es/1", ""), (2, "http://friend.org/1", link("bad.net")), (3, "http://ok.com/1", link("fine.org")),
             (4, "http://fine.org/1?q", ""), (5, None, None), (6, "no host", ""), (7, "http://www.ok.com/en/1", "")]
    rules = [("allow", "com", "/"), ("block", "ok.com", "/en/"), ("block", "net", "/es/")]
    found = {r.page_id: r for r in link_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block"}
    assert (found[1].host, found[1].path, found[7].rule, found[5].host) == ("bad.net", "/es/1", "ok.com/en/", "")


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "plain words"), ("a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
             ("a/y.txt", None), ("z.txt", "nothing here"), ("d/own.txt", f"{prose(1, 9)}\nLicensed under the Apache License, Version 2.0."), (None, "")]
    files += [(f"other/{i}", prose(i, 20)) for i in range(30)]
    found = {r.path: (r.licence, r.licence_from) for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/b/c/x.txt"] == ("CC-BY-NC-4.0", "a/b") and found["a/y.txt"] == ("MIT", "a")
    assert found["d/own.txt"] == ("Apache-2.0", "d/own.txt") and found["z.txt"] == found[None] == (None, None)


def test_licence_scans_keep_columns_named_like_their_own(spark):
    names = ["path", "text", "folder", "nearest", "above", "found", "length"]
    rows = [("a/LICENSE", "Released under the MIT License.", *range(5)), ("a/b/x", "plain words", *range(5, 10)), ("a/b/x", "plain words", *range(5, 10))]
    found = license_scan.scan(spark.createDataFrame(rows, names)).collect()
    assert sorted((*r[1:7], r.licence_from) for r in found) == [(*range(5), "MIT", "a/LICENSE"), *[(*range(5, 10), "MIT", "a")] * 2]


def test_a_notice_that_all_files_carry_is_found(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    files = [(f"a/{i}", f"{prose(i, 20)}\n{notice}") for i in range(3)]
    found = license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert [r.licence for r in found] == ["Apache-2.0"] * 3


def test_headers_tags_and_full_texts_are_told_apart():
    matcher, full = license_scan.Matcher(), dict(license_scan.full_texts())
    for licence, notice in [*license_scan.NOTICES, *full.items()]:
        assert not license_scan.TELLING.isdisjoint(license_scan.terms(notice))
        assert matcher.best(notice)[0] == licence
        commented = notice.strip().replace("\n", "\n# ")
        assert matcher.best(f"# Copyright 2020 J. Doe\n#\n# {commented}\n\nprint(1)\n")[0] == licence
    assert matcher.best("// SPDX-License-Identifier: MIT")[0] == "MIT"
    assert matcher.best("/* SPDX-License-Identifier: Zlib OR Apache-2.0 */")[0] == "Zlib OR Apache-2.0"
    assert matcher.best("\n".join(full["GPL-3.0"].split("\n")[:6]))[0] == "GPL-3.0"
    assert matcher.best("No permission is needed to read a licence plate.") == (None, 0.0)


def test_the_largest_source_stays_whole_where_logarithms_differ_in_the_last_bit(spark):
    rows = [(i, str(i), 742 if i == 0 else 487) for i in range(5)]
    mixed = temperature_mix.mix(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.col("n"))
    assert {r.doc_id for r in mixed.collect()} == set(range(5))

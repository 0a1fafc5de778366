"""The corpus queries on a folder of small tables, against brute force; and the whole pipeline.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stratolake.llm import queries
from tests.llm.test_corpus_operators import prose

SPACE = re.compile("[\x20\x09-\x0d]+")
#: Splits texts into pieces that are encoded separately.
GPT2_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two sources and labels: copies, near copies, rule breakers, null and empty texts."""
    english = lambda i: " ".join(f"the {w} of" if n % 3 else f"{w} and to" for n, w in enumerate(prose(i, 60).split()))
    texts = [english(i) for i in range(40)]
    texts += [texts[0].replace(" ", " \n", 5), texts[1], texts[2].replace("the", "this", 1), None, "", " \t ", "short", "#### " * 60]
    texts += [prose(99, 30) + "\n" + prose(98, 9) + "\n" + prose(98, 9), "same eight words again and again and again " * 6, "é🙂 x"]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web" if i % 4 else "books", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def words(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


def test_exact_copies_keep_the_smallest_id(spark, folder):
    path, texts = folder
    normal = {k: SPACE.sub(" ", t) for k, t in texts.items()}
    expected = set()
    for key, text in normal.items():
        group = [k for k, t in normal.items() if t == text]
        expected.add((key, min(group), len(group), key == min(group), digest(text)))
    found = queries.exact_copies(spark, path).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def test_shards_have_equal_numbers_of_rows_and_gapless_slots(spark, folder):
    path, texts = folder
    rows = queries.shards(spark, path).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_quality_counts_equal_a_plain_count(spark, folder):
    path, texts = folder
    for r in queries.quality_verdicts(spark, path).collect():
        text, found = texts[r.doc_id], words(texts[r.doc_id])
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        counts = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (r.base_failed and r.kept)


def test_removed_passages_leave_the_digest_of_the_rest(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in queries.passages_removed(spark, path).collect()}
    assert all(r.n_words == len(words(texts[k])) for k, r in rows.items())
    assert rows[41].n_removed == rows[41].n_words and rows[41].kept_sha256 == digest("")
    assert rows[5].n_removed == 0 and rows[5].kept_sha256 == digest(" ".join(words(texts[5])))


def test_near_copies_and_scores_cover_every_document(spark, folder):
    path, texts = folder
    groups = {r.doc_id: r.group_id for r in queries.near_duplicate_groups(spark, path).collect()}
    assert set(groups) == set(texts) and groups[42] == groups[2] == 2 and groups[5] == 5
    scores = queries.toxicity_scores(spark, path).collect()
    assert {r.doc_id: r.held_out for r in scores} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert {r.doc_id for r in queries.source_mixture(spark, path).collect()} == set(texts)


def test_tokens_are_those_of_tiktoken(spark, folder):
    tiktoken = pytest.importorskip("tiktoken")
    from stratolake.llm.byte_bpe import read_ranks

    path, texts = folder
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    library = tiktoken.Encoding("test", pat_str=GPT2_PIECES, mergeable_ranks=ranks, special_tokens={})
    for r in queries.tokens_and_text(spark, path).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(texts[r.doc_id]))


def test_the_pipeline_keeps_clean_documents_once_or_more(spark, folder):
    path, texts = folder
    result = corpus_pipeline.run(spark, path)
    kept = Counter(r.doc_id for r in result.select("doc_id").collect())
    assert "ids" in result.columns
    assert not kept.keys() & {40, 41, 42, 43, 44, 45, 46, 47, 49}
    assert max(kept.values()) <= 2
    passed = {r.doc_id for r in queries.quality_verdicts(spark, path).where("kept").collect()}
    assert set(kept) == {k for k in passed if k not in (40, 41, 42)}

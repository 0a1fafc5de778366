"""Toxicity scores from a subsequence string kernel.

Insults are recognised by their letters in order, gaps allowed: two words are
alike when they share triples of characters, each weighted less the further it
is stretched. So endings, doubled letters and inserted characters change a word
little. A support vector machine works on this kernel through Nyström landmarks,
a few dozen words that stand for all. Its decision is a sum over triples, so
one table of weights scores any word in time proportional to its length.

The sentences of a labelled document all carry its label, of which in a toxic
one only some deserve it. So a toxic document is a bag with at least one insult.
The machine starts from words that occur in toxic documents alone, too often for
chance. Then it takes turns: the most toxic piece of every toxic document is
taken to be its insult, the clean pieces that look most toxic join the others,
and it is fitted anew. A piece is a word, or letters written with spaces between
them. A text scores as its two most toxic pieces do, on a scale fitted to the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from, chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
LANDMARKS = 160
#: Clean pieces that the first fit learns from, and those added in each turn: of all there are, the ones that look most toxic.
CLEAN_PIECES, HARDEST = 15_000, 2_500
TURNS = 3
#: Single letters in a row that make a piece.
SPACED = 3
#: A word is toxic if so few documents of chance would hold it in toxic ones alone.
CHANCE = 1e-6

CODES = 64
DECAY = 0.5
#: Distances of the second and third character of a triple from the first.
STRETCHES = [(i, j) for j in range(2, 6) for i in range(1, j)]
PIECE = 24


@dataclass(frozen=True)
class Model:
    """Weights of character triples, and how the two highest word scores make a probability."""

    table: np.ndarray
    bias: float
    scale: tuple[float, float, float]


def _codes() -> np.ndarray:
    """A code for each character up to U+FFFF: letters a to z, digits, marks, and others by remainder."""
    codes = np.arange(1 << 16, dtype=np.int64) % 30 + 32
    codes[:128] = 30
    codes[ord("0") : ord("9") + 1] = 29
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


_CODES = _codes()
_EDGE = "\x1f"


def _triples(found: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each stretch: the words' numbers, their triples, and the weight."""
    marked = [f"{_EDGE}{w}{_EDGE}" for w in found]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points == ord(_EDGE), 31, _CODES[np.minimum(points, 0xFFFF)])
    owner = np.repeat(np.arange(len(marked)), [len(m) for m in marked])
    for i, j in STRETCHES:
        own = owner[:-j] == owner[j:] if len(owner) > j else np.zeros(0, bool)
        triple = (codes[: len(own)] * CODES + codes[i : i + len(own)]) * CODES + codes[j : j + len(own)]
        yield owner[: len(own)][own], triple[own], DECAY ** (j - 2)


def products(found: Sequence[str], table: np.ndarray) -> np.ndarray:
    """The sum of each word's triples, weighted by the table."""
    sums = np.zeros(len(found))
    for owner, triple, weight in _triples(found):
        sums += weight * np.bincount(owner, table[triple], len(found))
    return sums


def norms(found: Sequence[str]) -> np.ndarray:
    """Square root of each word's kernel with itself."""
    parts = [(owner * CODES**3 + triple, np.full(len(owner), weight)) for owner, triple, weight in _triples(found)]
    keys, places = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    weights = np.bincount(places, np.concatenate([w for _, w in parts]), len(keys))
    return np.sqrt(np.maximum(np.bincount(keys // CODES**3, weights**2, len(found)), 1e-12))


def _profiles(landmarks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each triple stands in the profiles (0 if no landmark has it), and a profile of unit length for each landmark."""
    places = np.zeros(CODES**3, np.int32)
    parts = list(_triples(landmarks))
    known = np.unique(np.concatenate([triple for _, triple, _ in parts]))
    places[known] = np.arange(1, len(known) + 1)
    profiles = np.zeros((len(landmarks), len(known) + 1))
    for owner, triple, weight in parts:
        np.add.at(profiles, (owner, places[triple]), weight)
    return places, profiles / np.sqrt(np.maximum(1e-12, (profiles**2).sum(1)))[:, None]


def _likeness(found: Sequence[str], places: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """The kernel of each word with each landmark, where words count as being of unit length."""
    sums = np.zeros((len(profiles), len(found)))
    for owner, triple, weight in _triples(found):
        at = places[triple]
        owner, at = owner[at > 0], at[at > 0]
        for total, profile in zip(sums, profiles):
            total += weight * np.bincount(owner, profile[at], len(found))
    return (sums / norms(found)).T


def fit_words(counts: dict[str, int], clean: list[str]) -> tuple[np.ndarray, float]:
    """Table and bias of a support vector machine that tells toxic words (above 0) from clean ones.

    Toxic words, given with the number of documents that use them, weigh by its square root.
    """
    toxic = list(counts)
    landmarks = toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]
    places, profiles = _profiles(landmarks)
    found = toxic + clean
    kernel = _likeness(found, places, profiles)
    values, vectors = np.linalg.eigh(_likeness(landmarks, places, profiles))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.column_stack([kernel @ root, np.ones(len(found))])
    y = np.where(np.arange(len(found)) < len(toxic), 1.0, -1.0)
    often = np.sqrt(np.array(list(counts.values()), float))
    cost = 10 * np.append(often / often.mean() * np.sqrt(len(clean) / len(toxic)), np.ones(len(clean)))
    w = np.zeros(x.shape[1])
    ridge = np.append(np.ones(len(w) - 1), 1e-3)
    for _ in range(20):  # Newton steps for the squared hinge loss
        inside = y * (x @ w) < 1
        weighted = x[inside] * cost[inside, None]
        w = np.linalg.solve(weighted.T @ x[inside] + np.diag(ridge), weighted.T @ y[inside])
    return ((root @ w[:-1]) @ profiles)[places], float(w[-1])


def pieces(text: str | None) -> Iterator[str]:
    """Lower-case words without marks at their ends, very long ones in overlapping parts; and letters in a row, joined."""
    letters: list[str] = []
    for word in (text or "").lower().split():
        if not word.isalpha():
            word = word.strip(".,;:!?#*$%&|<>\"'()[]{}-_=+/\\~@^`\x1f")
        if len(word) == 1:
            letters.append(word)
        elif letters and word:
            if len(letters) >= SPACED:
                yield from _parts("".join(letters))
            letters = []
        yield from _parts(word)
    if len(letters) >= SPACED:
        yield from _parts("".join(letters))


def _parts(word: str) -> Iterator[str]:
    if len(word) <= PIECE:
        yield word
    else:
        yield from (word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))


def _labelled_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece of a document once, with the document's label."""
    for batch in batches:
        found = [sorted({p for p in pieces(t) if len(p) > 1}) for t in batch.column("text").to_pylist()]
        labels = batch.column("label").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
        yield pa.RecordBatch.from_arrays([pa.array([p for f in found for p in f], pa.string()), labels], ["word", "label"])


def _insults(table: np.ndarray):
    """The most toxic piece of each document."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                some = sorted({p for p in pieces(text) if len(p) > 1})
                if some:
                    rows.append(some[int(np.argmax(products(some, table) / norms(some)))])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["word"])

    return found


def highest(texts: Iterable[str | None], table: np.ndarray, bias: float) -> np.ndarray:
    """The scores of the two most toxic words of each text; the bias where there are none."""
    numbers: dict[str, int] = {}
    documents = [[numbers.setdefault(p, len(numbers)) for p in pieces(t)] for t in texts]
    found, scores = list(numbers), np.full(len(numbers) + 1, bias)
    for start in range(0, len(found), 20_000):
        part = found[start : start + 20_000]
        sums = products(part, table)
        above = np.flatnonzero(sums > 0)  # other words score below the bias
        if len(above):
            scores[start + above] += sums[above] / norms([part[i] for i in above])
    return np.array([np.sort(np.append(scores[d], [bias, bias]))[-2:][::-1] for d in (np.array(d, np.int64) for d in documents)]).reshape(-1, 2)


def _scored_words(table: np.ndarray, bias: float):
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(products(found, table) / norms(found) + bias)], ["word", "score"])

    return scored


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of labels on the two highest scores."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -5, 5)
    return tuple(w.tolist())


def train(labelled: DataFrame) -> Model:
    """Learns from (text, label) rows; label 1 is toxic, rows with other labels than 0 and 1 don't count.

    At most about ``TRAINING_DOCUMENTS`` rows are used; null texts are empty,
    and repeated rows count each. Without a word that stands out in toxic ones,
    as in an empty table, all texts get the toxic share of the labels.
    """
    labelled = labelled.where("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    rows = labelled.count()
    part = min(1.0, TRAINING_DOCUMENTS / max(1, rows))
    chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit(8)), F.lit(1_000_000)) < int(part * 1_000_000)).checkpoint()
    share = float(chosen.agg(F.avg("label")).first()[0] or 0.0)
    flat = lambda: Model(np.zeros(CODES**3), 0.0, (0.0, 0.0, float(np.log((share + 1e-4) / (1 - share + 1e-4)))))
    if not 0 < share < 1:
        return flat()
    counts = (
        chosen.mapInArrow(_labelled_pieces, "word string, label int").groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("documents")).checkpoint()
    )
    least = max(3, int(np.ceil(np.log(CHANCE) / np.log(share))))
    starting = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("documents")))
    insults = {r.word: r.toxic for r in starting.orderBy(F.desc("toxic"), "word").collect()}
    clean = counts.where(F.col("toxic") < 0.5 * F.col("documents")).select("word", "documents")
    often = [r.word for r in clean.orderBy(F.desc("documents"), "word").limit(CLEAN_PIECES // 3).collect()]
    others = [r.word for r in clean.orderBy(F.xxhash64("word"), "word").limit(CLEAN_PIECES - len(often)).collect()]
    if not insults or not often:
        return flat()
    known = often + others
    table, bias = fit_words(insults, list(dict.fromkeys(known)))
    for _ in range(TURNS):
        picked = chosen.where("label = 1").mapInArrow(_insults(table), "word string").groupBy("word").agg(F.count("*").alias("picked"))
        picked = picked.join(clean, "word", "left_anti").orderBy(F.desc("picked"), "word").collect()
        insults = {r.word: r.picked for r in picked} | insults
        hardest = clean.mapInArrow(_scored_words(table, bias), "word string, score double").orderBy(F.desc("score"), "word")
        known = [r.word for r in hardest.limit(HARDEST).collect()] + known
        insults = dict(sorted(insults.items(), key=lambda c: (-c[1], c[0])))
        table, bias = fit_words(insults, list(dict.fromkeys(known)))
    table = table.astype(np.float32)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = highest(batch.column(0).to_pylist(), table, bias)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1).cast(pa.int64())], ["a", "b", "label"])

    points = np.array([tuple(r) for r in chosen.mapInArrow(measured, "a double, b double, label long").collect()])
    return Model(table, bias, _fit_scale(points[:, :2], points[:, 2]))


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """The documents without their texts, with a score from 0 to 1, higher for more toxic ones.

    Null and empty texts get the score of a text without toxic pieces. Repeated
    rows get equal scores, and empty tables give no rows. A column named as the
    result is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, out)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*rest).withColumn(out, F.lit(0.0)).schema

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in (batch.slice(i, 2_000) for i in range(0, len(batch), 2_000)):
                x = highest(part.column(text).to_pylist(), model.table, model.bias)
                p = 1 / (1 + np.exp(-np.clip(x @ model.scale[:2] + model.scale[2], -30, 30)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(p)], [*rest, out])

    return docs.mapInArrow(scored, schema)

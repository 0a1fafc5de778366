"""Finds credentials in texts: by rules, and by formats learned from what the rules find.

Rules find assignments to names like ``password`` and keys of fixed form. Their
finds are labelled credentials, from which a probabilistic automaton for each
kind learns how it is written; others learn how ordinary long tokens are. Each
starts as the tree of all prefixes; states whose futures are statistically
compatible are merged, which turns samples into a grammar with loops. Every
long token outside the rules' finds is then scored by how much likelier the
grammars of credentials are to write it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from stratolake.session import scratch_path

ASSIGNED, ACCESS_KEY, HEX_KEY, LEARNED = "assign", "access", "hex", "format"
#: Kinds in the order in which spans that start together are listed.
KINDS = [ASSIGNED, ACCESS_KEY, HEX_KEY, LEARNED]
_ASSIGNMENT = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_KEY = re.compile("[0-9a-f]{24,}")
#: Tokens that may be credentials, and how short an assigned value may be.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9+/_=-]")
LEAST_VALUE = 6

#: Different tokens of each kind that its grammar is learned from. Longer ones than ``LONGEST`` don't count.
TOKENS, LONGEST = 3_000, 200
#: A kind with fewer different tokens has no grammar; one of few tokens would know each of them by heart.
FEWEST = 30
#: States are compatible if shares this different would arise by chance less often than this.
CHANCE = 0.01
#: A token is a credential if that is so many times likelier than not.
ODDS = 99.0
SYMBOLS = 68


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) for all finds of the rules, by start, then kind."""
    found = [(ASSIGNED, *m.span(), m[2]) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(kind, *m.span(), m[0]) for kind, rule in ((ACCESS_KEY, _ACCESS_KEY), (HEX_KEY, _HEX_KEY)) for m in rule.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, token) for the long tokens that no find of the rules touches."""
    found, spans, at = [], sorted(s[1:3] for s in spans), 0
    covered = 0
    for m in _TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][1])
            at += 1
        if covered <= m.start():
            found.append((*m.span(), m[0]))
    return found


class Automaton:
    """A probabilistic automaton: for every state how often it was entered, left by each symbol, and ended in."""

    def __init__(self, samples: Iterable[str]):
        self.entered, self.ended, self.left, self.next = [0], [0], [{}], [{}]
        for sample in samples:
            state = 0
            self.entered[0] += 1
            for symbol in sample:
                self.left[state][symbol] = self.left[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.entered)
                    self.entered.append(0)
                    self.ended.append(0)
                    self.left.append({})
                    self.next.append({})
                state = self.next[state][symbol]
                self.entered[state] += 1
            self.ended[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Settles states from the most used on: each is merged into a compatible settled one, or settled itself."""
        settled, number = [0], {0}
        while True:
            open_states = [(self.entered[s], -s, parent, symbol) for parent in settled for symbol, s in self.next[parent].items() if s not in number]
            if not open_states:
                return
            _, state, parent, symbol = max(open_states)
            state = -state
            for other in [parent, *(s for s in settled if s != parent)]:
                if self._compatible(other, state):
                    self.next[parent][symbol] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
                number.add(state)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states end, go on and lead on alike, as far as their samples tell (Hoeffding's bound)."""
        waiting, spread = [(a, b)], math.sqrt(0.5 * math.log(2 / CHANCE))
        while waiting:
            a, b = waiting.pop()
            m, n = self.entered[a], self.entered[b]
            bound = spread * (m**-0.5 + n**-0.5)
            if bound >= 1:
                continue  # neither these nor the rarer states behind them can differ by so much
            if abs(self.ended[a] / m - self.ended[b] / n) > bound:
                return False
            for symbol in self.left[a].keys() | self.left[b].keys():
                if abs(self.left[a].get(symbol, 0) / m - self.left[b].get(symbol, 0) / n) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a state and the tree behind it to another state."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.entered[into] += self.entered[state]
            self.ended[into] += self.ended[state]
            for symbol, count in self.left[state].items():
                self.left[into][symbol] = self.left[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def log_likelihood(self, token: str) -> float:
        """Natural logarithm of the chance that the automaton writes this token; unseen symbols keep a small one."""
        state, total = 0, 0.0
        for symbol in token:
            total += math.log((self.left[state].get(symbol, 0) + 0.5 / SYMBOLS) / (self.entered[state] + 1))
            state = self.next[state].get(symbol, state)
        return total + math.log((self.ended[state] + 0.5) / (self.entered[state] + 1))


class Formats:
    """A grammar for each kind of token, weighted by how common the kind is."""

    def __init__(self, samples: dict[str, list[str]], totals: dict[str, int]):
        grammars = {kind: (math.log(totals[kind]), Automaton(tokens)) for kind, tokens in sorted(samples.items())}
        self.credentials = [g for kind, g in grammars.items() if kind in KINDS]
        self.others = [g for kind, g in grammars.items() if kind not in KINDS]

    def is_credential(self, token: str) -> bool:
        likeliest = lambda grammars: max(weight + grammar.log_likelihood(token) for weight, grammar in grammars)
        return likeliest(self.credentials) - likeliest(self.others) > math.log(ODDS)


_SPAN = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())
_FOUND = ArrayType(StructType(_SPAN.fields).add("value", StringType()))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def _search(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For every row its key, the finds of the rules, and other tokens that may be credentials."""

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "start", "end", "value"]
        for batch in batches:
            spans, tokens = [], []
            for cell in batch.column(1):
                value = cell.as_py() or ""
                found = rule_spans(value)
                spans.append([dict(zip(names, s)) for s in found])
                tokens.append([dict(zip(names, (LEARNED, *t))) for t in other_tokens(value, found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS), pa.array(tokens, _ARROW_SPANS)], ["key", "spans", "tokens"])

    schema = StructType().add("key", docs.schema[key].dataType).add("spans", _FOUND).add("tokens", _FOUND)
    return docs.select(key, text).mapInArrow(searched, schema)


def learn(found: DataFrame) -> Formats | None:
    """Learns from a bounded number of different tokens of each kind, chosen by a hash.

    Tokens that no rule finds are numbers, words or mixed. None if there
    are too few credentials or too few others.
    """
    token = F.col("value")
    other = F.when(~token.rlike("[A-Za-z]"), "number").when(~token.rlike("[0-9]"), "word").otherwise("mixed")
    every = found.select(F.explode(F.concat("spans", "tokens")).alias("span")).select("span.kind", "span.value").where(F.length("value") <= LONGEST)
    every = every.withColumn("kind", F.when(F.col("kind") == LEARNED, other).otherwise(F.col("kind"))).groupBy("kind", "value").count().checkpoint()
    kinds = every.groupBy("kind").agg(F.sum("count").alias("total"), F.count("*").alias("different"))
    totals = {r.kind: r.total for r in kinds.where(F.col("different") >= FEWEST).collect()}
    if not totals.keys() & set(KINDS) or not totals.keys() - set(KINDS):
        return None
    samples = {}
    for kind in totals:  # every task hands on no more than the tokens wanted
        drawn = every.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(TOKENS)
        samples[kind] = [r.value for r in drawn.select("value").collect()]
    return Formats(samples, totals)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans): for every row the kind, start and end of all credentials in its text, by start, then kind.

    Positions count code points, the end is exclusive. Spans of the kind
    ``format`` are tokens that no rule finds but that are written like the
    credentials found in this table. Null and empty texts have none; repeated
    rows and null keys are rows like others; empty tables give no rows. Other
    columns don't matter.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "secrets")
    _search(docs, key, text).write.parquet(path)
    found = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(learn(found))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats, known = shared.value, {}
        for batch in batches:
            result = []
            for spans, tokens in zip(batch.column("spans").to_pylist(), batch.column("tokens").to_pylist()):
                for token in tokens if formats else ():
                    value = token["value"]
                    if value not in known:
                        known = known if len(known) < 100_000 else {}
                        known[value] = formats.is_credential(value)
                    if known[value]:
                        spans.append(token)
                result.append(sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(result, _ARROW_SPANS)], [key, "spans"])

    result = found.mapInArrow(scored, StructType().add(key, docs.schema[key].dataType).add("spans", _FOUND))
    plain = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return result.withColumn("spans", plain)

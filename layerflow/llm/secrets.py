"""Credentials in texts: fixed patterns, and formats learned from the credentials they find.

A bounded sample of matched values is put into a prefix tree. States whose continuations do not
differ statistically are merged (ALERGIA), which leaves a probabilistic automaton of the formats.
Every further candidate is scored by its likelihood a character under that automaton.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import in_slices, small_batches

#: (kind, pattern, group to measure, its least length), in the order in which equal starts are listed.
PATTERNS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "format"
#: Further candidates: long runs of key characters with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: So many distinct matched values, chosen by hash, are learned from.
SAMPLE = 600
#: Longer values teach nothing about a format, but would add a state for each character.
LONGEST_EXAMPLE = 200
SYMBOLS = 64
PLACEHOLDER = "[credential removed]"

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the fixed patterns, by start and then in the patterns' order."""
    found = [
        (match.start(), place, kind, match.end())
        for place, (kind, pattern, group, least) in enumerate(PATTERNS)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def base_values(text: str) -> list[str]:
    """The credentials themselves: what is assigned, or the whole key."""
    return [m[g] for _, p, g, least in PATTERNS for m in p.finditer(text) if len(m[g]) >= least]


class FormatAutomaton:
    """Probabilistic automaton over the characters of credentials, inferred from examples."""

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]  # how many examples left by each character
        self.ended = [0]
        for example in sorted(examples):
            state = 0
            for letter in example:
                self.passed[state][letter] = self.passed[state].get(letter, 0) + 1
                if letter not in self.next[state]:
                    self.next[state][letter] = len(self.next)
                    self.next.append({})
                    self.passed.append({})
                    self.ended.append(0)
                state = self.next[state][letter]
            self.ended[state] += 1
        self._spread = math.sqrt(math.log(2 / alpha) / 2)
        self._merge_states()
        scores = sorted(map(self.score, examples))
        #: The likelihood that all but one in fifty examples reach.
        self.least = scores[len(scores) // 50] if scores else math.inf

    def _visits(self, state: int) -> int:
        return self.ended[state] + sum(self.passed[state].values())

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self._spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding's bound on every frequency below the two states."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for letter in self.passed[a].keys() | self.passed[b].keys():
                if self._differ(self.passed[a].get(letter, 0), n, self.passed[b].get(letter, 0), m):
                    return False
                if letter in self.next[a] and letter in self.next[b]:
                    pairs.append((self.next[a][letter], self.next[b][letter]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ended[a] += self.ended[b]
            for letter, times in self.passed[b].items():
                self.passed[a][letter] = self.passed[a].get(letter, 0) + times
                if letter in self.next[a]:
                    pairs.append((self.next[a][letter], self.next[b][letter]))
                else:
                    self.next[a][letter] = self.next[b][letter]

    def _merge_states(self) -> None:
        """Takes states in breadth-first order; each is merged into a kept one or kept itself."""
        kept = [0]
        while True:
            border = next(((s, x, t) for s in kept for x, t in sorted(self.next[s].items()) if t not in kept), None)
            if border is None:
                self.states = len(kept)
                return
            state, letter, child = border
            for other in kept:
                if self._compatible(other, child):
                    self.next[state][letter] = other
                    self._fold(other, child)
                    break
            else:
                kept.append(child)

    def score(self, text: str) -> float:
        """Mean log-likelihood of a character; unseen characters get a small share."""
        state, total = 0, 0.0
        for letter in text:
            visits = self._visits(state)
            total += math.log((self.passed[state].get(letter, 0) + 0.01) / (visits + 0.01 * SYMBOLS))
            state = self.next[state].get(letter, 0)
        return total / max(1, len(text))

    def accepts(self, text: str) -> bool:
        return self.score(text) >= self.least


def learn_formats(docs: DataFrame) -> FormatAutomaton:
    """Learns from ``SAMPLE`` distinct values that the fixed patterns find anywhere in ``docs (text)``.

    Values of more than ``LONGEST_EXAMPLE`` characters are not learned from; they are still found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = {v for x in batch.column("text").to_pylist() if x for v in base_values(x) if len(v) <= LONGEST_EXAMPLE}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(values), pa.string())], ["value"])

    values = docs.select("text").mapInArrow(run, "value string").distinct()
    with small_batches(docs.sparkSession):
        examples = values.orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()
    return FormatAutomaton([x["value"] for x in examples])


def all_spans(text: str, formats: FormatAutomaton) -> list[Span]:
    """The fixed patterns' spans, and learned ones that overlap none of them, by start."""
    base, learned = base_spans(text), []
    at = covered = 0  # fixed spans passed so far, and where the furthest of them ends
    for m in CANDIDATE.finditer(text):
        while at < len(base) and base[at][1] < m.end():
            covered = max(covered, base[at][2])
            at += 1
        if covered <= m.start() and formats.accepts(m[0]):
            learned.append((LEARNED, m.start(), m.end()))
    return sorted(base + learned, key=lambda x: x[1]) if learned else base


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by a placeholder; overlapping spans share one."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, formats: FormatAutomaton) -> DataFrame:
    """``doc_id``, matches of each fixed pattern, the digest of their spans, and all spans as text.

    ``docs`` has ``doc_id, text``; other columns are ignored. A null text counts as empty. Spans
    are written ``kind:start:end`` in code points, end exclusive, joined by commas.
    """
    sent = docs.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for batch in in_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = all_spans(text or "", sent.value)
                base = [x for x in spans if x[0] != LEARNED]
                counts = [sum(x[0] == kind for x in base) for kind, *_ in PATTERNS]
                rows.append((*counts, hashlib.sha256(join(base).encode()).hexdigest(), join(spans)))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = list(zip(*rows)) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def remove_secrets(docs: DataFrame, formats: FormatAutomaton) -> DataFrame:
    """``docs`` with a placeholder for every credential in ``text``; other columns stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [x and redact(x, all_spans(x, sent.value)) for x in batch.column("text").to_pylist()]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)

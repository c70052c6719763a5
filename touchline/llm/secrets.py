"""Secrets in texts: fixed patterns, and a convolutional network for what the patterns miss.

The patterns find assignments of passwords and tokens, access keys and long hexadecimal strings. Every
other string without white space is a candidate: a small character network, written in numpy, reads all of it
together with the text before and after it. The patterns' findings are its positive examples and the remaining
candidates the negative ones. The patterns run over every document first, and each kind of example is drawn
separately, so that findings are learned from however rare they are. A quarter of the texts is held out: the
threshold is the highest that still finds `RECALL` of all findings in them.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import extended, read_table, written

SAMPLE = 6_000  # examples of each kind that the network is trained on, at most
SAMPLE_OF_TASK = 1_000  # and those that one task offers
LONGEST_EXAMPLE = 4_096  # bounds the sample in memory; longer candidates are scored like others
RECALL = 0.98

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),  # as runs of any length, of which the shorter are dropped
}
KINDS = [*PATTERNS, "network"]
KEYWORDS = ("passw", "secret", "token", "api")
SHORTEST = 6  # characters of a candidate, as of an assigned value
LONG = 20  # candidates from this length on are rare in prose and drawn as a kind of their own

BEFORE, AFTER = 24, 8  # signs that the network reads before and after a candidate
WIDTH, FILTERS, SIGNS = 4, 12, 10
PIECE = 8_192  # characters read at once
DOUBLINGS = 5  # candidates of under 2 ** (DOUBLINGS + 1) windows are read together

Span = tuple[int, str, int]  # start, kind, end
OTHER, OTHER_LONG, FINDING, BESIDE = range(4)  # kinds of candidates; the last are keywords of a finding


def known_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost and without overlaps within a kind; places count characters."""
    found: list[Span] = []
    low = text.lower() if ":" in text or "=" in text else ""
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), "assign", m.end()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), "hex", m.end()) for m in PATTERNS["hex"].finditer(text)]


def _sign_table() -> np.ndarray:
    """For each of the first 128 characters a few traits; others count as letters of prose."""
    table = np.zeros((129, SIGNS), np.float32)
    for code in range(128):
        c = chr(code)
        traits = (c.isdigit(), c in "abcdef", c.islower(), c.isupper(), c in ":=", c in "\"'", c.isspace(), c in "+/_-.", c in "aeiou")
        table[code, 1:] = traits
    table[128, 3] = 1
    table[0, 0] = 1  # beyond either end of the text
    return table


SIGN_TABLE = _sign_table()
IN_CANDIDATE = np.array([re.match(r"[A-Za-z0-9+/_=-]", chr(code)) is not None for code in range(128)] + [False])


def coded(text: str) -> np.ndarray:
    """Character codes of a text, with empty places before and behind it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.pad(np.minimum(codes, 128).astype(np.uint8), (BEFORE, AFTER + (4 << DOUBLINGS)))


def candidates(text: str, codes: np.ndarray, known: list[Span]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and kind of all candidates of a text."""
    turns = np.flatnonzero(np.diff(IN_CANDIDATE[codes])) + 1 - BEFORE
    starts, ends = turns[::2], turns[1::2]
    enough = ends - starts >= SHORTEST
    starts, ends = starts[enough], ends[enough]
    kinds = np.where(ends - starts >= LONG, OTHER_LONG, OTHER)

    def mark(start: int, end: int, kind: int) -> None:
        kinds[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = kind

    for start, _, end in known:
        mark(start, end, BESIDE)
    for start, kind, end in known:
        mark(PATTERNS["assign"].match(text, start).start(2) if kind == "assign" else start, end, FINDING)
    return starts, ends, kinds


@dataclass
class SecretNetwork:
    """One convolution, the highest response of each filter before, in and after a candidate, and a logistic layer."""

    filters: np.ndarray
    offsets: np.ndarray
    out: np.ndarray
    bias: float
    threshold: float = np.inf  # finds nothing until it is trained

    @classmethod
    def new(cls, seed: int = 5) -> SecretNetwork:
        rng = np.random.default_rng(seed)
        filters = (rng.standard_normal((WIDTH * SIGNS, FILTERS)) / 3).astype(np.float32)
        return cls(filters, np.zeros(FILTERS, np.float32), (rng.standard_normal(3 * FILTERS) / 6).astype(np.float32), 0.0)

    def _responses(self, codes: np.ndarray) -> np.ndarray:
        """Response of each filter at every window of the codes."""
        tables = SIGN_TABLE @ self.filters.reshape(WIDTH, SIGNS, FILTERS)
        count = len(codes) - WIDTH + 1
        found = tables[0].take(codes[:count], 0)
        for i in range(1, WIDTH):
            found += tables[i].take(codes[i : i + count], 0)
        return found

    def _peak(self, codes: np.ndarray) -> np.ndarray:
        """Highest response of each filter in codes of any length."""
        parts = range(0, len(codes) - WIDTH + 1, PIECE)
        return np.max([self._responses(codes[i : i + PIECE + WIDTH - 1]).max(0) for i in parts], 0)

    def log_odds(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Scores of candidates of a coded text, in their order, rounded down to hundredths."""
        peaks, i = np.empty((len(starts), 3, FILTERS), np.float32), 0
        while i < len(starts):
            base = int(starts[i])
            j = int(np.searchsorted(starts, base + PIECE))
            # A candidate begins at start + BEFORE of the piece; levels[k] holds the highest of 2 ** k responses from each place on.
            start, size = starts[i:j] - base, ends[i:j] - starts[i:j]
            long = np.flatnonzero(size - WIDTH + 1 >= 2 << DOUBLINGS)
            size[long] = SHORTEST
            levels = [self._responses(codes[base : base + PIECE + BEFORE + AFTER + (4 << DOUBLINGS)])]
            for k in range(DOUBLINGS):
                levels.append(np.maximum(levels[-1][: -(1 << k)], levels[-1][1 << k :]))
            inside = start + BEFORE
            fields = ((start, np.full_like(size, BEFORE)), (inside, size), (inside + size, np.full_like(size, AFTER)))
            for field, (first, signs) in enumerate(fields):
                windows = signs - WIDTH + 1
                depth = np.frexp(windows)[1] - 1
                for k in np.unique(depth):
                    at = np.flatnonzero(depth == k)
                    last = first[at] + windows[at] - (1 << int(k))
                    peaks[i + at, field] = np.maximum(levels[k].take(first[at], 0), levels[k].take(last, 0))
            for c in (i + long).tolist():
                end = int(ends[c]) + BEFORE
                peaks[c, 1], peaks[c, 2] = self._peak(codes[int(starts[c]) + BEFORE : end]), self._peak(codes[end : end + AFTER])
            i = j
        features = np.maximum(peaks + self.offsets, 0).reshape(len(starts), 3 * FILTERS)
        return np.floor((features @ self.out + self.bias).astype(float) * 100) / 100

    def step(self, examples: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the mean cross-entropy, on candidates with the signs around them."""
        codes = np.concatenate(examples)
        signs = np.pad(SIGN_TABLE[codes], ((0, WIDTH), (0, 0)))
        x = np.concatenate([signs[i : i + len(codes)] for i in range(WIDTH)], 1)
        responses = np.maximum(x @ self.filters + self.offsets, 0)
        peaks, start = np.empty((len(examples), 3, FILTERS), int), 0
        for n, example in enumerate(examples):
            stop = start + len(example)
            for field, (a, b) in enumerate(((start, start + BEFORE), (start + BEFORE, stop - AFTER), (stop - AFTER, stop))):
                peaks[n, field] = responses[a : b - WIDTH + 1].argmax(0) + a
            start = stop
        pooled = responses[peaks, np.arange(FILTERS)]
        features = pooled.reshape(len(examples), -1)
        error = ((_sigmoid(features @ self.out + self.bias) - labels) / len(labels)).astype(np.float32)
        slopes = error[:, None, None] * self.out.reshape(3, FILTERS) * (pooled > 0)
        self.filters -= rate * np.einsum("nkfw,nkf->wf", x[peaks], slopes)
        self.offsets -= rate * slopes.sum((0, 1))
        self.out -= rate * (features.T @ error)
        self.bias -= rate * float(error.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def train(examples: list[tuple[int, bytes]], steps: int = 1_500, seed: int = 9) -> SecretNetwork:
    """Fit to examples: the kind of each candidate, and its codes with those around it. The threshold is left open."""
    network, rng = SecretNetwork.new(), np.random.default_rng(seed)
    kinds = [[np.frombuffer(codes, np.uint8) for k, codes in examples if k == kind] for kind in (OTHER, OTHER_LONG, FINDING)]
    others, findings = [k for k in kinds[:2] if k], kinds[2]
    if not others or not findings:
        return network
    for step in range(steps):
        part = [side[i] for side in others for i in rng.integers(len(side), size=32 // len(others))]
        part += [findings[i] for i in rng.integers(len(findings), size=32)]
        network.step(part, np.repeat(np.float32([0, 1]), 32), 0.3 * (1 - step / steps))
    return network


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))


def _held_out(text_hash: int) -> bool:
    return text_hash % 4 == 0


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of each kind with the smallest hashes, from texts that are not held out."""
    kept: dict[int, list[tuple[int, bytes]]] = {OTHER: [], OTHER_LONG: [], FINDING: []}
    bounds = dict.fromkeys(kept, np.uint64(2**64 - 1))

    def cut(kind: int) -> None:
        kept[kind] = sorted(kept[kind])[:SAMPLE_OF_TASK]
        if len(kept[kind]) == SAMPLE_OF_TASK:
            bounds[kind] = np.uint64(kept[kind][-1][0])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            if not text or _held_out(value := _text_hash(text)):
                continue
            starts, ends, kinds = candidates(text, codes := coded(text), known_spans(text))
            order = (starts.astype(np.uint64) + np.uint64(value)) * np.uint64(0x9E3779B97F4A7C15)
            order ^= order >> np.uint64(32)
            order *= np.uint64(0xC2B2AE3D27D4EB4F)
            for kind, found in kept.items():
                for c in np.flatnonzero((kinds == kind) & (order < bounds[kind]) & (ends - starts <= LONGEST_EXAMPLE)).tolist():
                    found.append((int(order[c]), codes[starts[c] : ends[c] + BEFORE + AFTER].tobytes()))
                if len(found) > 2 * SAMPLE_OF_TASK:
                    cut(kind)
    for kind in kept:
        cut(kind)
    rows = [(kind, value >> 1, codes) for kind, found in kept.items() for value, codes in found]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.int32(), pa.int64(), pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["kind", "hash", "codes"])


def fit(docs: DataFrame) -> SecretNetwork:
    """Train on a sample of each kind of candidate and set the threshold on all findings of the held-out texts.

    If no held-out text has a finding, all findings set it. Without any finding there is nothing to learn from: then a
    warning is given and the network finds nothing.
    """
    texts = docs.select("text")
    offered = written(texts.mapInArrow(_examples, "kind int, hash long, codes binary"))
    sample = [offered.where(F.col("kind") == kind).orderBy("hash", "codes").limit(SAMPLE) for kind in (OTHER, OTHER_LONG, FINDING)]
    rows = sample[0].union(sample[1]).union(sample[2]).toArrow()
    network = train(sorted(zip(rows["kind"].to_pylist(), rows["codes"].to_pylist(), strict=True)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[bool, float]] = []
            for text in batch.column(0).to_pylist():
                if text and (known := known_spans(text)):
                    starts, ends, kinds = candidates(text, codes := coded(text), known)
                    own = kinds == FINDING
                    found += [(_held_out(_text_hash(text)), x) for x in network.log_odds(codes, starts[own], ends[own]).tolist()]
            held, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.bool_()), pa.array(scores, pa.float64())], names=["held", "score"])

    counts = texts.mapInArrow(scored, "held boolean, score double").groupBy("held", "score").count().collect()  # a row per hundredth
    counts = [r for r in counts if r["held"]] or counts
    if not counts:
        warnings.warn("no text has a finding to learn from: only the patterns apply", stacklevel=2)
        return network
    allowed = (1 - RECALL) * sum(r["count"] for r in counts)
    for row in sorted(counts, key=lambda r: r["score"]):
        network.threshold = row["score"]
        allowed -= row["count"]
        if allowed < 0:
            break
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """`docs` with column `secrets`: array of (kind, start, end), by start and then kind; places count characters.

    A null text counts as empty. The network adds spans of kind "network" and never removes one.
    """
    docs = docs.drop("secrets")
    names = docs.columns

    def spans(text: str) -> list[dict]:
        known = known_spans(text)
        if np.isfinite(network.threshold):
            starts, ends, kinds = candidates(text, codes := coded(text), known)
            free = kinds < FINDING
            starts, ends = starts[free], ends[free]
            found = network.log_odds(codes, starts, ends) >= network.threshold
            known += [(start, "network", end) for start, end in zip(starts[found].tolist(), ends[found].tolist(), strict=True)]
        known.sort(key=lambda s: (s[0], KINDS.index(s[1])))
        return [{"kind": kind, "start": start, "end": end} for start, kind, end in known]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(t or "") for t in batch.column(names.index("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*names, "secrets"])

    return docs.mapInArrow(run, extended(docs.schema, secrets="array<struct<kind: string, start: long, end: long>>"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all places, and a digest of the places the patterns found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit(docs)).select("doc_id", "secrets")

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "network")
    return found.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )

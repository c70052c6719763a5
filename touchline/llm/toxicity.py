"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters the network through its word bucket and its character n-grams, as smoothed log-odds of
toxic against clean training texts. A text is read in overlapping windows; the network scores every window
and the text takes the score of its most toxic one, calibrated on the training texts. So a few insults
in a long text count as much as in a short one.

The network is trained in numpy on the driver, on a bounded sample of labelled texts (`SAMPLE` per label).
Scoring runs in Arrow batches on the executors and reads every text as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import extended, read_table

SAMPLE = {1: 2_000, 0: 3_000}  # labelled texts that the model is fitted on, at most, by label
WINDOW, STRIDE = 64, 48  # words
BUCKETS = 1 << 17
GRAMS = (4, 5, 6)  # signs of a character n-gram, the break before or after a word included
HIDDEN = 8
WINDOWS_AT_ONCE = 2_048
TEXTS_AT_ONCE = 1_000
SMOOTHING = 2.0

_BREAK = 10
_PLACES = np.random.default_rng(5).integers(1, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (hashes ^ (hashes >> np.uint32(13))) & np.uint32(BUCKETS - 1)


@dataclass
class Words:
    """Different words with the buckets of each word and of its character n-grams."""

    word: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]  # for each length: buckets, and the word each belongs to

    @classmethod
    def of(cls, words: list[str]) -> Words:
        plain = [w.strip(".,;:!?\"'()[]#$%&*") or w for w in words]
        raw = np.frombuffer(b"\n" + "\n".join(plain).encode() + b"\n", np.uint8).astype(np.uint32)
        breaks = np.flatnonzero(raw == _BREAK)
        owner = np.cumsum(raw == _BREAK, dtype=np.int32) - 1
        place = np.arange(len(raw)) - breaks[owner]
        whole = np.add.reduceat(raw * _PLACES[place & 63], breaks[:-1]) if len(words) else np.zeros(0, np.uint32)
        grams = []
        for n in GRAMS:
            if len(raw) < n:
                grams.append((np.zeros(0, np.uint32), np.zeros(0, np.int32)))
                continue
            count = len(raw) - n + 1
            hashes = np.full(count, n, np.uint32)
            for k in range(n):
                hashes += raw[k : k + count] * _PLACES[k]
            inside = owner[n - 2 : n - 2 + count] == owner[:count]  # a break only at either end
            grams.append((_buckets(hashes[inside]), owner[:count][inside]))
        return cls(_buckets(whole.astype(np.uint32)), grams)


def indexed(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, each text's words as places in them, and where each text begins."""
    place: defaultdict[str, int] = defaultdict()
    place.default_factory = place.__len__  # a new word takes the next place
    found = []
    for text in texts:
        words = text.lower().split()
        found.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
    starts = np.r_[0, np.cumsum([len(f) for f in found], dtype=np.int64)]
    return list(place), np.concatenate([np.zeros(0, np.int32), *found]), starts


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over every text: first word, number of words, text. A text has one at least."""
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.minimum(turn * STRIDE, np.maximum(lengths[text] - WINDOW, 0))
    return starts[text] + first, np.minimum(lengths[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Odds:
    """Log-odds of each word and n-gram bucket between toxic and clean texts."""

    word: np.ndarray
    grams: list[np.ndarray]

    @classmethod
    def fit(cls, words: Words, tokens: np.ndarray, starts: np.ndarray, toxic: np.ndarray, use: np.ndarray) -> Odds:
        """Count in how many texts of each label a bucket occurs, over the texts in `use`."""
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        size = len(words.word)
        seen = np.sort(text[use[text]] * size + tokens[use[text]])
        seen = seen[np.r_[True, seen[1:] != seen[:-1]]] if len(seen) else seen  # a text counts once
        per_word = [np.bincount(seen[toxic[seen // max(size, 1)] == label] % max(size, 1), minlength=size) for label in (0, 1)]
        totals = [max(1, int((use & (toxic == label)).sum())) for label in (0, 1)]

        def odds(buckets: np.ndarray, owner: np.ndarray) -> np.ndarray:
            clean, bad = (
                np.bincount(buckets, weights=n[owner].astype(float), minlength=BUCKETS) / total
                for n, total in zip(per_word, totals, strict=True)
            )
            prior = SMOOTHING / min(totals)
            return np.log((bad + prior) / (clean + prior)).astype(np.float32)

        return cls(odds(words.word, np.arange(size)), [odds(*g) for g in words.grams])

    def inputs(self, words: Words) -> np.ndarray:
        """One row per word: its own log-odds, then the highest and mean of its n-grams of each length."""
        size = len(words.word)
        columns = [self.word[words.word]] if size else [np.zeros(0, np.float32)]
        for table, (buckets, owner) in zip(self.grams, words.grams, strict=True):
            high, mean = np.zeros(size, np.float32), np.zeros(size, np.float32)
            if len(owner):
                firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                values = table[buckets]
                high[owner[firsts]] = np.maximum.reduceat(values, firsts)
                mean[owner[firsts]] = np.add.reduceat(values, firsts) / np.diff(np.r_[firsts, len(owner)])
            columns += [high, mean]
        return np.stack(columns, 1)


@dataclass
class Network:
    """Two gated recurrent layers, one per direction, and attention over their states."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, inputs: int, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        weights = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in ("f", "b"):
            weights |= {f"W{side}": draw(inputs, 3 * HIDDEN), f"U{side}": draw(HIDDEN, 3 * HIDDEN)}
            weights[f"a{side}"] = np.zeros(3 * HIDDEN, np.float32)
        return cls(weights)

    def _read(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States (steps, rows, HIDDEN) of one direction; x: projected inputs (steps, rows, 3 HIDDEN)."""
        u, n = self.weights[f"U{side}"], HIDDEN
        h = np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            past = h @ u
            gates = _sigmoid(x[t, :, : 2 * n] + past[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[t, :, 2 * n :] + r * past[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, z, r, c, past[:, 2 * n :]))
            h = h + z * (c - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention over the real words of each window, and what it gathers; nothing for an empty window."""
        real = np.arange(len(states))[:, None] < sizes
        scores = np.where(real, states @ self.weights["attend"], -1e9)
        shares = np.exp(scores - scores.max(0)) * real
        shares /= np.maximum(shares.sum(0), 1e-9)
        return shares, np.einsum("tn,tnh->nh", shares, states)

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Inputs times input weights, once per word; the last row is for places beyond a text's end."""
        padded = np.r_[inputs, np.zeros((1, inputs.shape[1]), np.float32)]
        return {s: padded @ self.weights[f"W{s}"] + self.weights[f"a{s}"] for s in ("f", "b")}

    def logits(self, projected: dict[str, np.ndarray], places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(s, projected[s][places], None) for s in ("f", "b")], 2)
        return self._pool(states, sizes)[1] @ self.weights["out"] + self.weights["bias"]

    def gradients(self, inputs: np.ndarray, places: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over some windows."""
        w, n = self.weights, HIDDEN
        kept: dict[str, list] = {"f": [], "b": []}
        x = np.where((places < len(inputs))[:, :, None], inputs[np.minimum(places, len(inputs) - 1)], np.float32(0))
        states = np.concatenate([self._read(s, x @ w[f"W{s}"] + w[f"a{s}"], kept[s]) for s in ("f", "b")], 2)
        shares, pooled = self._pool(states, sizes)
        error = ((_sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(labels)).astype(np.float32)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_shares = np.einsum("tnh,nh->tn", states, d_pooled)
        d_scores = shares * (d_shares - (shares * d_shares).sum(0))
        found["attend"] = np.einsum("tn,tnh->h", d_scores, states)
        d_states = shares[:, :, None] * d_pooled + d_scores[:, :, None] * w["attend"]
        for side, cut in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
            u = w[f"U{side}"]
            d_w, d_u, d_a = (np.zeros_like(w[f"{k}{side}"]) for k in "WUa")
            d_h = np.zeros((len(labels), n), np.float32)
            for t, h, z, r, c, past in reversed(kept[side]):
                d_h = d_h + d_states[t, :, cut]
                d_c = d_h * z * (1 - c * c)
                d_in = np.concatenate([d_h * (c - h) * z * (1 - z), d_c * past * r * (1 - r), d_c], 1)
                d_past = np.concatenate([d_in[:, : 2 * n], d_c * r], 1)
                d_w += x[t].T @ d_in
                d_a += d_in.sum(0)
                d_u += h.T @ d_past
                d_h = d_h * (1 - z) + d_past @ u.T
            found |= {f"W{side}": d_w, f"U{side}": d_u, f"a{side}": d_a}
        return found


def _places(tokens: np.ndarray, first: np.ndarray, sizes: np.ndarray, padding: int) -> np.ndarray:
    """Words of each window as (WINDOW, windows), `padding` beyond a text's end."""
    steps = np.arange(WINDOW)[:, None]
    if not len(tokens):
        return np.full((WINDOW, len(first)), padding)
    return np.where(steps < sizes, tokens[np.minimum(first + steps, len(tokens) - 1)], padding)


@dataclass
class ToxicityModel:
    odds: Odds
    network: Network
    scale: float = 1.0
    shift: float = 0.0

    def _logits(self, inputs: np.ndarray, tokens: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        projected, logits = self.network.project(inputs), np.empty(len(first), np.float32)
        for i in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            places = _places(tokens, first[part], sizes[part], len(inputs))
            logits[part] = self.network.logits(projected, places, sizes[part])
        return logits

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity from 0 to 1 for each text."""
        known, tokens, starts = indexed(texts)
        if not texts:
            return np.zeros(0)
        first, sizes, text = windows(starts)
        logits = self._logits(self.odds.inputs(Words.of(known)), tokens, first, sizes)
        return _sigmoid(self.scale * _highest(logits, text).astype(float) + self.shift)


class NothingLearned:
    """Stands for a model where there were no toxic or no clean texts to learn from: every score is 0."""

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.zeros(len(texts))


def _highest(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The highest value of each text's windows."""
    return np.maximum.reduceat(values, np.flatnonzero(np.r_[True, text[1:] != text[:-1]]))


def _strongest(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window of each text with the highest value."""
    order = np.lexsort((-values, text))
    return order[np.r_[True, text[order][1:] != text[order][:-1]]]


def train(texts: list[str], labels: list[int], steps: int = 600, share: float | None = None, seed: int = 3) -> ToxicityModel:
    """Fit the model. Each half of the texts is read with the log-odds of the other, so they mean what they will for new texts.

    `share` is the share of toxic texts where the scores will be used, by default that of `labels`.
    """
    toxic, rng = np.array(labels, np.int64), np.random.default_rng(seed)
    known, tokens, starts = indexed(texts)
    words = Words.of(known)
    half = rng.permutation(len(texts)) % 2 == 0
    inputs = np.concatenate([Odds.fit(words, tokens, starts, toxic, use).inputs(words) for use in (~half, half)])
    crossed = tokens + np.repeat(np.where(half, 0, len(known)), np.diff(starts))
    first, sizes, text = windows(starts)
    # The window with the strongest signs stands for a text: at first by the inputs, then by the network itself.
    sums = np.r_[0, np.cumsum(np.maximum(inputs[crossed][:, [0, 1, 3, 5]], 0).max(1) ** 2)]
    chosen = _strongest(sums[first + sizes] - sums[first], text)
    others = rng.permutation(np.flatnonzero(toxic[text] == 0))[: len(texts) // 2]
    chosen = np.r_[chosen, others]
    network = Network.new(inputs.shape[1])
    model = ToxicityModel(Odds.fit(words, tokens, starts, toxic, np.ones(len(texts), bool)), network)
    mean, spread = {k: 0.0 for k in network.weights}, {k: 0.0 for k in network.weights}
    for step in range(1, steps + 1):
        if step % (steps // 3) == 0 and step < steps:
            chosen = np.r_[chosen, _strongest(model._logits(inputs, crossed, first, sizes), text)]
        part = rng.choice(chosen, 128)
        size, label = sizes[part], toxic[text[part]].astype(np.float32)
        size[:2], label[:2] = 0, 0  # a text without words is clean
        places = _places(crossed, first[part], size, len(inputs))
        for k, g in network.gradients(inputs, places, size, label).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            rate = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            network.weights[k] = (network.weights[k] - rate * mean[k] / (np.sqrt(spread[k]) + 1e-7)).astype(np.float32)
    highest = _highest(model._logits(inputs, crossed, first, sizes), text).astype(float)
    empty = np.full(len(texts) // 50 + 1, network.weights["bias"][0], float)
    model.scale, model.shift = _calibrated(np.r_[highest, empty], np.r_[toxic, np.zeros(len(empty), int)])
    if share:
        model.shift += float(np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean())))
    return model


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve from text logits to labels, by Newton steps with a small ridge."""
    x, at = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ at)
        slope = x.T @ (p - labels) + 0.1 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(at[0]), 1e-3), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, sample: dict[int, int] | None = None) -> ToxicityModel | NothingLearned:
    """Fit on `docs` (doc_id, text) and `labels` (doc_id, toxic), at most `sample` texts per label, chosen by hash.

    Labels other than 0 and 1 and labels without a text are ignored. Unless both occur, nothing is learned.
    """
    sample = sample or SAMPLE
    named = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull())
    drawn = [
        named.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for label, size in sample.items()
    ]
    ids = drawn[0].union(drawn[1]).distinct()  # bounded by `sample`
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_pylist()
    if len(set(toxic)) < 2:
        return NothingLearned()
    share = named.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    return train([t or "" for t in rows["text"].to_pylist()], toxic, share=share)


def score(docs: DataFrame, model: ToxicityModel | NothingLearned) -> DataFrame:
    """`docs` with column `toxicity` (0 to 1) from the whole of each text; a null text counts as empty."""
    docs = docs.drop("toxicity")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 2 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = shared.value.scores([t or "" for t in part.column(names.index("text")).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=[*names, "toxicity"])

    return docs.mapInArrow(run, extended(docs.schema, toxicity="double"))


def held_out(column: str = "doc_id") -> F.Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )

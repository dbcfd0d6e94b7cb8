"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A short run of words is represented by the average of the embeddings of all
character n-grams in it; a linear softmax over that average says how toxic the run
is. Embeddings and softmax are trained jointly, in numpy. Misspelt or inflected
insults never seen in training share most n-grams with known ones and so land near
them. A document scores as its most toxic run: one insult in a long text counts as
much as in a short one.

Only documents are labelled, not runs. Training therefore goes in rounds: of a toxic
document only the run that looked most toxic so far is an example of toxicity, and of
clean documents those runs are studied that looked worst.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.shingles import text_bytes

SAMPLE = 1500  # labelled documents of each class that training reads at most
RUN = 2  # words averaged together
BUCKETS = 1 << 17  # n-grams are hashed to so many embeddings
DIMENSIONS = 8
SIZES = (4, 6, 8)  # bytes per n-gram, a space standing for a word's edge
_SPACES = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def subwords(text: bytes | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashed n-grams of a text, the word each belongs to, and the number of words."""
    joined = b" ".join((text or b"").lower().translate(_SPACES).split())
    if not joined:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
    data = np.frombuffer(b" " + joined + b" ", dtype=np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1  # a word's bytes and the space before it
    code = data.astype(np.uint32)
    crossed = np.zeros(len(data), dtype=bool)  # a space inside the n-gram
    found, owners = [], []
    for n in range(2, max(SIZES) + 1):
        if len(code) < 2:
            break
        crossed = crossed[:-1] | space[n - 2 : len(space) - 1] if n > 2 else crossed[:-1]
        code = code[:-1] * np.uint32(0x01000193) ^ data[n - 1 :]
        if n in SIZES:
            keep = np.flatnonzero(~crossed)
            found.append((code[keep] * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(15))
            owners.append(word[keep])
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), int(word[-1])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), int(word[-1])


@dataclass
class ToxicityModel:
    """The softmax applied to each embedding in advance: log odds per n-gram, and the bias."""

    odds: np.ndarray
    bias: float

    def run_scores(self, text: bytes | None) -> np.ndarray:
        """Log odds of every run of ``RUN`` neighbouring words."""
        grams, owners, words = subwords(text)
        if not words:
            return np.zeros(0)
        total = np.bincount(owners, self.odds[grams], minlength=words)[:words]
        count = np.bincount(owners, minlength=words)[:words]
        width = min(RUN, words)
        total, count = (np.convolve(x, np.ones(width), "valid") for x in (total, count))
        return total / np.maximum(count, 1) + self.bias

    def score(self, text: bytes | None) -> float:
        """From 0 to 1, for the most toxic run; 0 without words."""
        runs = self.run_scores(text)
        return float(1 / (1 + np.exp(-np.clip(runs.max(), -30, 30)))) if len(runs) else 0.0


@dataclass
class _Runs:
    """All runs of the training documents: n-grams laid end to end, and each run's span and document."""

    grams: np.ndarray
    spans: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> _Runs:
        grams, spans, owners, size = [np.zeros(0, np.int32)], [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)], 0
        for document, text in enumerate(texts):
            found, word, words = subwords(text)
            ends = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=words))])
            width = min(RUN, words)
            both = np.stack([ends[: len(ends) - width], ends[width:]], axis=1) if words else spans[0]
            both = both[both[:, 1] > both[:, 0]] + size
            grams.append(found[np.argsort(word, kind="stable")].astype(np.int32))
            spans.append(both)
            owners.append(np.full(len(both), document))
            size += len(found)
        return cls(np.concatenate(grams), np.concatenate(spans), np.concatenate(owners))

    def means(self, values: np.ndarray) -> np.ndarray:
        """The average of one value per n-gram over each run."""
        out = np.zeros(len(self.spans))
        for at in range(0, len(out), 1 << 16):  # in blocks, to keep the running sums small
            starts, ends = self.spans[at : at + (1 << 16)].T
            before = np.concatenate([[0.0], np.cumsum(values[self.grams[starts[0] : ends[-1]]])])
            out[at : at + (1 << 16)] = (before[ends - starts[0]] - before[starts - starts[0]]) / (ends - starts)
        return out

    def highest(self, scores: np.ndarray, documents: int) -> np.ndarray:
        top = np.full(documents, -np.inf)
        np.maximum.at(top, self.owners, scores)
        return top


def _leading(runs: _Runs, scores: np.ndarray, how_many: int) -> np.ndarray:
    """The ``how_many`` highest-scoring runs of every document."""
    order = np.lexsort((-scores, runs.owners))
    first = np.searchsorted(runs.owners[order], runs.owners[order])
    return order[np.arange(len(order)) - first < how_many]


def fit(texts: list[bytes | None], toxic: list[int], rounds: int = 5, epochs: int = 6, seed: int = 3) -> ToxicityModel:
    """Train on whole documents with labels 0 and 1."""
    label = np.array(toxic, dtype=np.int64)
    runs = _Runs.of(texts)
    if len(set(toxic)) < 2 or not len(runs.owners):
        return ToxicityModel(np.zeros(BUCKETS), 20.0 if toxic and min(toxic) == 1 else -20.0)
    # The first choice of runs: n-grams that far more toxic than clean documents hold.
    held = np.zeros((2, BUCKETS))
    first = np.searchsorted(runs.owners, np.arange(len(texts) + 1))
    for document, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            held[label[document], np.unique(runs.grams[runs.spans[a, 0] : runs.spans[b - 1, 1]])] += 1
    scores = runs.means(np.log((held[1] + 0.1) / (label.sum() + 1)) - np.log((held[0] + 0.1) / ((1 - label).sum() + 1)))

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    squares = np.full(BUCKETS, 1e-6)
    clean = np.flatnonzero(label[runs.owners] == 0)
    against = random.choice(clean, min(len(clean), 20 * len(texts)), replace=False)
    for _ in range(rounds):
        leading = _leading(runs, scores, 10)
        against = np.union1d(against, leading[label[runs.owners[leading]] == 0])
        best = _leading(runs, scores, 1)
        chosen = np.concatenate([against, best[label[runs.owners[best]] == 1]])
        weight = np.where(label[runs.owners[chosen]] == 1, max(1.0, len(against) / (20 * label.sum())), 1.0)
        for _ in range(epochs):
            order = random.permutation(len(chosen))
            for at in range(0, len(order), 2048):
                rows = chosen[order[at : at + 2048]]
                spans = runs.spans[rows]
                lengths = spans[:, 1] - spans[:, 0]
                used = runs.grams[_positions(spans)]
                mean = np.add.reduceat(vectors[used], np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
                logits = mean @ softmax + bias
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(rows)), label[runs.owners[rows]]] -= 1
                error *= weight[order[at : at + 2048], None]
                back = np.repeat(error @ softmax.T / lengths[:, None], lengths, axis=0)
                softmax -= (1.0 / len(rows)) * (mean.T @ error)
                bias -= (1.0 / len(rows)) * error.sum(axis=0)
                touched, place = np.unique(used, return_inverse=True)
                step = np.stack([np.bincount(place, back[:, k]) for k in range(DIMENSIONS)], axis=1)
                squares[touched] += (step * step).sum(axis=1)
                vectors[touched] -= 0.5 * step / np.sqrt(squares[touched])[:, None]
        odds = vectors @ (softmax[:, 1] - softmax[:, 0])
        scores = runs.means(odds) + bias[1] - bias[0]
    # Documents, not runs, are judged: move the bias to where it parts the training documents best.
    top = runs.highest(scores, len(texts))
    cuts = np.quantile(top[np.isfinite(top)], np.linspace(0, 1, 401))
    errors = [(top[label == 0] >= c).mean() * 2 + (top[label == 1] < c).mean() for c in cuts]
    good = cuts[np.flatnonzero(np.array(errors) <= min(errors) + 1e-9)]
    return ToxicityModel(odds, float(bias[1] - bias[0] - (good[0] + good[-1]) / 2))


def _positions(spans: np.ndarray) -> np.ndarray:
    """Every place inside the spans, one span after the other."""
    lengths = spans[:, 1] - spans[:, 0]
    ends = np.cumsum(lengths)
    return np.repeat(spans[:, 0] - ends + lengths, lengths) + np.arange(ends[-1])


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, toxic); rows whose label is NULL are left out.

    At most ``SAMPLE`` documents of each class take part, chosen by hash of doc_id.
    """
    rows = labelled.filter("toxic in (0, 1)").select("doc_id", "text", "toxic")
    picked = None
    for label in (0, 1):
        some = rows.filter(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        picked = some if picked is None else picked.unionByName(some)
    sample = rows.join(F.broadcast(picked.distinct()), "doc_id", "left_semi")
    found = sorted(sample.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text or ""))
    return fit([(r.text or "").encode() for r in found], [r.toxic for r in found])


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that scores a text column, from 0 to 1; texts without words score 0."""
    shared = spark.sparkContext.broadcast(model)  # fixed size: one number per bucket

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in text_bytes(texts)], pa.float64())

    return score

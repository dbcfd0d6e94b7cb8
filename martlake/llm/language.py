"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One classifier per bit, a naive Bayes model
over character n-grams, tells from a text whether its language has that bit set;
the text's language is the codeword nearest to all predictions, each disagreement
weighted by how confident the bit's classifier is and how often it is right. Since
codewords differ in several bits, a few wrong bits don't matter, and a text whose two
nearest codewords are about equally far is flagged as ambiguous.

The models come from n-gram counts over all labelled documents, added up in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.shingles import text_bytes

BUCKETS = 1 << 16  # n-grams are hashed to so many counters
ORDER = 3  # bytes per n-gram
UNDETERMINED = "und"
AMBIGUOUS = 0.6  # scores below this are flagged
_OVERLAP = 3.0  # neighbouring n-grams repeat each other's evidence about so many times
_SPACES = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def letters(text: bytes | None) -> bytes:
    """Lower-cased words without digits and signs, one space around each; empty without letters."""
    joined = b" ".join((text or b"").decode().lower().encode().translate(_SPACES).split())
    return b" " + joined + b" " if any(map(str.isalpha, joined.decode())) else b""


def ngram_buckets(text: bytes) -> np.ndarray:
    """Hashed n-grams of a text."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    if len(data) < ORDER:
        return np.zeros(0, dtype=np.uint32)
    code = data[: len(data) - ORDER + 1].copy()
    for k in range(1, ORDER):
        code <<= np.uint32(8)
        code |= data[k : len(data) - ORDER + 1 + k]
    return code * np.uint32(0x9E3779B1) >> np.uint32(16)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language; the same number of languages gives the same code.

    Up to five languages use every way of splitting them in two. More use random
    splits, about ten per doubling of the number, the best of a hundred draws.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    draw, best, distance = np.random.default_rng(seed), None, -1.0
    for _ in range(100):
        code = draw.choice([-1.0, 1.0], (languages, int(np.ceil(10 * np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        agree = code @ code.T - 2.0 * code.shape[1] * np.eye(languages)
        if code.shape[1] - agree.max() > distance:
            best, distance = code, code.shape[1] - agree.max()
    return best


@dataclass
class LanguageModel:
    """languages; code (language x bit); weights (n-gram bucket x bit) as log odds; trust per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and a score from 0 to 1 for one text."""
        found = letters(text)
        if not found or not self.languages:
            return UNDETERMINED, 0.0
        margins = self.weights[ngram_buckets(found)].sum(axis=0, dtype=np.float64) / _OVERLAP
        losses = (self.trust * np.logaddexp(0.0, -self.code * np.clip(margins, -40, 40))).sum(axis=1)
        near = np.exp((losses.min() - losses) / max(self.trust.sum() / 2, 1e-9))
        best = int(losses.argmin())
        return self.languages[best], float(near[best] / near.sum())


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on all rows of ``labelled`` (text, lang) whose lang is not NULL."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def settle() -> None:
            nonlocal size
            for lang, buckets in held.items():
                found = np.bincount(np.concatenate(buckets), minlength=BUCKETS)
                totals[lang] = totals[lang] + found if lang in totals else found
            held.clear()
            size = 0

        for batch in batches:
            for text, lang in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                buckets = ngram_buckets(letters(text))
                held.setdefault(lang, []).append(buckets)
                size += len(buckets)
                if size >= 1 << 20:
                    settle()
        settle()
        for lang, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], ["lang", "bucket", "n"]
            )

    found = (
        labelled.filter("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows a language
    )
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.ones((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    counts = np.zeros((len(languages), BUCKETS))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[lang] for lang in names], found["bucket"].to_numpy()] = found["n"].to_numpy()
    shares = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS)
    code = codewords(len(languages))
    sides = [(code == s).T @ shares / np.maximum((code == s).sum(axis=0), 1)[:, None] for s in (1.0, -1.0)]
    weights = np.log(sides[0] / sides[1]).T if code.shape[1] else np.zeros((BUCKETS, 0))
    # A bit is trusted by how far apart its classifier keeps the two sides per n-gram.
    apart = np.abs(shares @ weights).mean(axis=0) if code.shape[1] else np.zeros(0)
    return LanguageModel(languages, code, weights.astype(np.float32), apart / max(apart.mean(), 1e-9) if len(apart) else apart)


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A column function from a text column to a struct of lang, score (0 to 1) and ambiguous.

    Texts that are NULL or have no letter are undetermined, with score 0.
    """
    shared = spark.sparkContext.broadcast(model)  # fixed size: buckets x bits

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in text_bytes(texts)]
        return pa.StructArray.from_arrays(
            [
                pa.array([lang for lang, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array([score < AMBIGUOUS for _, score in found], pa.bool_()),
            ],
            ["lang", "score", "ambiguous"],
        )

    return identify

"""Quality scores from a Gaussian kernel over document statistics.

Each document is summed up in a few statistics: lengths, repetition, the shares of
capitals, digits and signs. Random Fourier features approximate a Gaussian kernel
over them, so a linear fit can follow curved boundaries. The fit is ridge regression:
its normal equations are sums over documents, which every partition adds up by itself.
Isotonic calibration then turns the raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.llm.shingles import text_bytes

STATISTICS = [
    "log_words", "log_word_length", "word_length_spread", "distinct_words", "top_word", "repeated_neighbours",
    "capitals", "digits", "signs", "top_sign", "signed_word_ends", "log_line_words", "repeated_lines", "distinct_letters",
]
FEATURES = 384  # random Fourier features
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1e-3  # per labelled document
BINS = 1000  # raw scores are calibrated at this resolution

_KIND = np.zeros(256, dtype=np.int64)  # 0 letters and the like, 1 white space, 2 capitals, 3 digits, 4 signs
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4


def statistics(text: bytes | None) -> np.ndarray:
    """The ``STATISTICS`` of one whole text; all 0 without words."""
    words = text.split() if text else []
    if not words:
        return np.zeros(len(STATISTICS))
    bytes_of = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    kinds = np.bincount(_KIND, bytes_of, minlength=5)
    visible = max(kinds.sum() - kinds[1], 1)
    lengths = np.fromiter(map(len, words), dtype=np.int64)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    order = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ends = np.frombuffer(b"".join([w[-1:] for w in words]), dtype=np.uint8)
    return np.array([
        np.log1p(len(words)),
        np.log(lengths.mean()),
        lengths.std() / lengths.mean(),
        len(numbers) / len(words),
        np.bincount(order).max() / len(words),
        (order[1:] == order[:-1]).mean() if len(words) > 1 else 0.0,
        kinds[2] / visible,
        kinds[3] / visible,
        kinds[4] / visible,
        bytes_of[_KIND == 4].max() / visible,
        (_KIND[ends] == 4).mean(),
        np.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        np.count_nonzero(bytes_of) / 256,
    ])


@dataclass
class QualityModel:
    """Standardisation, random features, ridge coefficients and the calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((rows - self.centre) / self.scale, -8, 8) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.coefficients

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.levels)


def isotonic(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to the observed ones (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for total, positive in zip(totals, positives):
        blocks.append([total, positive, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(n), positive / total) for total, positive, n in blocks])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats``, the statistics of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def train(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``labelled`` (stats, quality) whose quality is 0 or 1."""
    rows = labelled.filter("quality in (0, 1)").select("stats", F.col("quality").cast("double").alias("y"))
    columns = range(len(STATISTICS))
    moments = rows.agg(
        *[F.avg(F.col("stats")[i]) for i in columns], *[F.stddev_pop(F.col("stats")[i]) for i in columns], F.count("*")
    ).first()
    count = moments[-1]
    centre, scale = np.array([m or 0.0 for m in moments[:-1]]).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(
        centre, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES)),
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]),
    )
    if not count:
        return model

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.hstack([x, batch.column(1).to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array([r.tobytes() for r in total], pa.binary())], ["row", "sums"]
        )

    def merge(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_buffer()) for s in table["sums"])
        return pa.table({"row": table["row"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    sums = rows.mapInArrow(add_up, "row long, sums binary").groupBy("row").applyInArrow(merge, "row long, sums binary")
    system = np.array([np.frombuffer(r.sums) for r in sorted(sums.collect(), key=lambda r: r.row)])
    model.coefficients = np.linalg.solve(system[:, :-1] + RIDGE * count * np.eye(len(system)), system[:, -1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.floor(model.raw(_matrix(batch.column(0))) * BINS), -BINS, 2 * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "y"])

    bins = rows.mapInArrow(place, "bin long, y double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    found = np.array(sorted((r.bin, r.n, r.y) for r in bins.collect()), dtype=np.float64)
    model.steps, model.levels = (found[:, 0] + 0.5) / BINS, isotonic(found[:, 1], found[:, 2])
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``stats`` (doc_id, stats): doc_id and score (0 to 1, higher is better)."""
    shared = stats.sparkSession.sparkContext.broadcast(model)  # fixed size

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(apply, "doc_id long, score double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) after learning from ``labels`` (doc_id, quality).

    A text without words has all statistics 0 and is scored like any other. Rows that
    share a doc_id are scored one by one; columns of other names are ignored. Without a
    single label every score is 0.5.
    """
    stats = Scratch(docs.sparkSession, "quality").write("stats", document_statistics(docs))
    return score(stats, train(stats.join(labels.select("doc_id", "quality"), "doc_id")))

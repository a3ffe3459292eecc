"""Quality scores: random Fourier features of document statistics, ridge regression, isotonic calibration.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each whole text.  Every partition sums its part of the normal equations; only
sums of a fixed size meet, on the driver, where the ridge system is solved.
Scores are then calibrated by isotonic regression over counts in fixed bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import id_fold, read_documents, saved, text_blocks
from storepulse.llm.spans import hash_spans, mixed, spans_of, word_ngrams, word_spans
from storepulse.sources.tables import read_table

FOURIER_FEATURES = 256
RIDGE = 1e-3
# Raw scores from LOW to HIGH fall into so many bins for calibration.
BINS, LOW, HIGH = 2000, -0.5, 1.5

# Byte classes counted in each text.
_CLASSES = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b == 32 else
                     4 if b in b"\n\r" else 5 if b in b".,;:'\"-()" else 6 if b in b"!?" else 7 if b in b"|*#_=+~" else
                     8 if b < 128 else 9 for b in range(256)])
STATISTICS = 10 + 9


def _share_distinct(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes by their number, in each text; 1 where there is none."""
    _, first = np.unique(mixed(hashes + mixed(doc.astype(np.uint64))), return_index=True)
    total = np.bincount(doc, minlength=n)
    return np.where(total > 0, np.bincount(doc[first], minlength=n) / np.maximum(total, 1), 1.0)


def statistics_of(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, STATISTICS): shares of byte classes, lengths, and how much repeats."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    text = np.repeat(np.arange(n), np.diff(offsets))
    shares = np.bincount(text * 10 + _CLASSES[buf], minlength=n * 10).reshape(n, 10) / size[:, None]
    start, end, doc = word_spans(buf, offsets)
    words, length = np.bincount(doc, minlength=n), (end - start).astype(float)
    mean = np.bincount(doc, length, n) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(np.bincount(doc, length ** 2, n) / np.maximum(words, 1) - mean ** 2, 0))
    line_start, line_end, line_doc = spans_of(buf != 10, offsets)
    lines = np.bincount(line_doc, minlength=n)
    grams, bounds = word_ngrams(buf, offsets, 3)
    gram_doc = np.repeat(np.arange(n), np.diff(bounds))
    return np.column_stack([
        np.sqrt(shares), np.log1p(np.diff(offsets)), np.log1p(words), np.log1p(mean), np.log1p(spread),
        np.log1p(words / np.maximum(lines, 1)), np.log1p(lines),
        _share_distinct(hash_spans(buf, start, end), doc, n),
        _share_distinct(hash_spans(buf, line_start, line_end), line_doc, n), _share_distinct(grams, gram_doc, n)])


@dataclass
class QualityModel:
    """Standardisation, Fourier directions, ridge weights, and the calibrated value of each score bin."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def fourier(self, x: np.ndarray) -> np.ndarray:
        angle = np.clip((x - self.mean) / self.scale, -6, 6) @ self.directions + self.phases
        return np.column_stack([np.cos(angle) * np.sqrt(2 / len(self.phases)), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.fourier(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        at = (np.clip(self.raw(x), LOW, HIGH) - LOW) / (HIGH - LOW) * BINS
        return np.interp(at, np.arange(BINS) + 0.5, self.calibrated)


def isotonic(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of positives by bin (pool adjacent violators); interpolated over empty bins.

    One positive and one negative spread over the bins keep scores inside 0 and 1.
    """
    blocks: list[list[float]] = []
    for at in np.flatnonzero(total):
        blocks.append([positive[at], total[at], at * total[at]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    centre = [b[2] / b[1] for b in blocks]
    value = np.interp(np.arange(len(total)), centre, [b[0] / b[1] for b in blocks])
    return np.clip(value, 0, 1) * 0.998 + 0.002 * np.arange(len(total)) / len(total)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of every row's whole text; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offsets in text_blocks(batches, "text"):
            flat = statistics_of(buf, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), STATISTICS)
                 .cast(pa.list_(pa.float64()))], ["doc_id", "x"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, x array<double>")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, STATISTICS))


def fit(rows: DataFrame, seed: int = 5) -> QualityModel | None:
    """Fit on all ``rows`` (x, label 0 or 1); None where there are none."""
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, STATISTICS))
        for frame in frames:
            x = matrix(frame.x)
            total += [np.full(STATISTICS, len(x)), x.sum(0), (x * x).sum(0)]
        yield pd.DataFrame({"i": range(3), "sums": list(total)})

    def summed(parts: DataFrame) -> dict[int, np.ndarray]:
        """Element-wise sums of the partitions' arrays, by number."""
        added = parts.groupBy("i").applyInPandas(
            lambda f: pd.DataFrame({"i": f.i[:1], "sums": [np.sum(np.stack(f.sums.to_numpy()), 0)]}), parts.schema)
        return {r.i: np.array(r.sums) for r in added.collect()}

    schema = "i int, sums array<double>"
    sums = summed(rows.select("x").mapInPandas(moments, schema))
    if not sums or not sums[0][0]:
        return None
    n, mean = sums[0][0], sums[1] / sums[0][0]
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.sqrt(np.maximum(sums[2] / n - mean ** 2, 0)) + 1e-3,
                         rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FOURIER_FEATURES)),
                         rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.zeros(BINS))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for frame in frames:
            z = model.fourier(matrix(frame.x))
            total += z.T @ np.column_stack([z, frame.label])
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    sums = summed(rows.select("x", "label").mapInPandas(equations, schema))
    system = np.stack([sums[i] for i in range(FOURIER_FEATURES + 1)])
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * n / FOURIER_FEATURES * np.eye(len(system)), system[:, -1])

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BINS))
        for frame in frames:
            at = ((np.clip(model.raw(matrix(frame.x)), LOW, HIGH) - LOW) / (HIGH - LOW) * (BINS - 1)).astype(int)
            total += [np.bincount(at, minlength=BINS), np.bincount(at, frame.label, BINS)]
        yield pd.DataFrame({"i": range(2), "sums": list(total)})

    sums = summed(rows.select("x", "label").mapInPandas(binned, schema))
    model.calibrated = isotonic(sums[0], sums[1])
    return model


def score(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of measured rows; 0.5 for all without a model."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            value = model.score(matrix(frame.x)) if model else np.full(len(frame), 0.5)
            yield pd.DataFrame({"doc_id": frame.doc_id, "score": value})

    return rows.select("doc_id", "x").mapInPandas(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out of training.

    Several labels of one document count by their mean, rounded.
    """
    rows = saved(measured(read_documents(spark, root)))
    labels = (read_table(spark, root, "labels").filter("quality is not null").groupBy("doc_id")
              .agg(F.round(F.avg("quality")).cast("double").alias("label")).filter(id_fold("doc_id", 3) != 1))
    model = fit(rows.join(labels, "doc_id").select("x", "label"))
    return score(rows, model).select(
        "doc_id", F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

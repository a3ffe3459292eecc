"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time on a
bounded sample of labelled excerpts.  It labels every byte position of every
text; a document's probabilities are the mean over its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import among_first, id_fold, read_documents, text_blocks

UNDETERMINED = "und"
CLEAR = 0.9  # a score above this outweighs the language that a document is labelled with
# Bounds of the training sample: documents of each language, characters of each.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 600
SEGMENT = 128  # positions that share one recurrent state
LANES = 4096  # segments run side by side
BLOCK_SCORES = 1 << 23  # position probabilities held at once


@dataclass
class ByteTagger:
    """Weights of both directions: byte tables (2, 256, 3h), recurrence (2, h, 3h), output (2h, k)."""

    languages: list[str]
    table: np.ndarray
    recur: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def states(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, 2, lanes, h) for bytes (steps, lanes); ``keep`` gathers what training needs."""
        steps, lanes = x.shape
        h = self.recur.shape[1]
        state = np.zeros((2, lanes, h), np.float32)
        states = np.empty((steps, 2, lanes, h), np.float32)
        for t in range(steps):
            given = np.stack([self.table[0][x[t]], self.table[1][x[steps - 1 - t]]])
            own = state @ self.recur
            gates = np.tanh((given[..., :2 * h] + own[..., :2 * h]) * np.float32(0.5))
            gates = gates * np.float32(0.5) + np.float32(0.5)
            hold, reset = gates[..., :h], gates[..., h:]
            new = np.tanh(given[..., 2 * h:] + reset * own[..., 2 * h:])
            if keep is not None:
                keep.append((state, hold, reset, new, own[..., 2 * h:]))
            state = new + hold * (state - new)
            states[t, 0], states[steps - 1 - t, 1] = state
        return states

    def position_probabilities(self, states: np.ndarray) -> np.ndarray:
        """Softmax over the languages at every position: (steps, lanes, k)."""
        h = self.recur.shape[1]
        logits = states[:, 0] @ self.out[:h] + states[:, 1] @ self.out[h:] + self.bias
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def document_probabilities(self, buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean position probabilities of each text; zeros for an empty one."""
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        doc = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = offsets[doc] + nth * SEGMENT
        length = np.minimum(SEGMENT, offsets[doc + 1] - start)
        total = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(SEGMENT)[:, None]
        for i in range(0, len(doc), LANES):
            s, n = start[i:i + LANES], length[i:i + LANES]
            real = steps < n
            x = np.where(real, buf[np.minimum(s + steps, len(buf) - 1)], 0)
            states = self.states(x)
            block = max(1, BLOCK_SCORES // (len(s) * len(self.languages)))
            for t in range(0, SEGMENT, block):
                p = (self.position_probabilities(states[t:t + block]) * real[t:t + block, :, None]).sum(0)
                np.add.at(total, doc[i:i + LANES], p)
        return total / np.maximum(sizes, 1)[:, None]


def fit_tagger(excerpts: list[bytes], labels: list[str], hidden: int = 8, epochs: int = 12,
               steps: int = 96, lanes: int = 128, rate: float = 0.02, seed: int = 7) -> ByteTagger:
    """Train on excerpts cut into rows of ``steps`` bytes, each position labelled with its text's language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = [(np.frombuffer(b[i:i + steps].ljust(steps, b"\0"), np.uint8), languages.index(k))
            for b, k in zip(excerpts, labels) for i in range(0, max(len(b) - steps // 2, 1), steps)]
    x_all, y_all = np.stack([r[0] for r in rows]), np.array([r[1] for r in rows])
    # Every third row is cut short, so that short texts are learned too.
    short = rng.integers(8, steps, len(x_all)) + steps * (np.arange(len(x_all)) % 3 > 0)
    x_all = np.where(np.arange(steps) < short[:, None], x_all, 0)
    k = len(languages)
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.3, (2, 256, 3 * hidden)), (0.3, (2, hidden, 3 * hidden)), (0.3, (2 * hidden, k)), (0.0, (k,)))]
    model = ByteTagger(languages, *weights)
    first, second, n = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    total = epochs * max(1, len(x_all) // lanes)
    for _ in range(epochs):
        order = rng.permutation(len(x_all))
        for i in range(0, max(len(order) - lanes + 1, 1), lanes):
            pick = order[i:i + lanes]
            n += 1
            for w, g, a, b in zip(weights, gradients(model, x_all[pick].T, y_all[pick]), first, second):
                np.clip(g, -1, 1, out=g)
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * (1 - 0.9 * n / total) * (a / (1 - 0.9 ** n)) / (np.sqrt(b / (1 - 0.99 ** n)) + 1e-8)
    return model


def gradients(model: ByteTagger, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    steps, lanes = x.shape
    h = model.recur.shape[1]
    kept: list = []
    states = model.states(x, kept)
    error = model.position_probabilities(states)
    error[:, np.arange(lanes), y] -= 1
    error /= steps * lanes
    out = np.concatenate([np.einsum("tbh,tbk->hk", states[:, d], error, optimize=True) for d in (0, 1)])
    from_out = np.stack([error @ model.out[:h].T, (error @ model.out[h:].T)[::-1]], 1)
    table, recur = np.zeros_like(model.table), np.zeros_like(model.recur)
    back = np.zeros((2, lanes, h), np.float32)
    for t in reversed(range(steps)):
        before, hold, reset, new, own = kept[t]
        back = back + from_out[t]
        d_new = back * (1 - hold) * (1 - new * new)
        d_hold = back * (before - new) * hold * (1 - hold)
        d_reset = d_new * own * reset * (1 - reset)
        for d, at in ((0, x[t]), (1, x[steps - 1 - t])):
            np.add.at(table[d], at, np.concatenate([d_hold[d], d_reset[d], d_new[d]], -1))
        d_own = np.concatenate([d_hold, d_reset, d_new * reset], -1)
        recur += before.transpose(0, 2, 1) @ d_own
        back = back * hold + d_own @ model.recur.transpose(0, 2, 1)
    return [table, recur, out.astype(np.float32), error.sum((0, 1)).astype(np.float32)]


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteTagger | None:
    """Fit on a bounded excerpt sample of labelled rows; None where no row has text and language.

    The sample holds SAMPLE_DOCS documents, chosen by a hash, of every language,
    SAMPLE_CHARS characters of each from a hashed position.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("pick"),
                       F.col(text_col).alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    room = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1))
    rows = rows.select("lang", "pick", F.substring("text", F.pmod("pick", room).cast("int") + 1,
                                                   F.lit(SAMPLE_CHARS)).alias("text"))
    languages = rows.groupBy("lang").count()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    sample = (rows.join(F.broadcast(languages), "lang")
              .filter(among_first(F.col("pick"), SAMPLE_DOCS, F.col("count"))).withColumn("nth", nth)
              .filter(F.col("nth") <= SAMPLE_DOCS).orderBy("lang", "nth").select("lang", "text").collect())
    return fit_tagger([r.text.encode() for r in sample], [r.lang for r in sample]) if sample else None


def best_language(model: ByteTagger | None, letters: np.ndarray, buf: np.ndarray,
                  offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; ``und`` and 0 where ``letters`` is false."""
    names = np.array([*(model.languages if model else []), UNDETERMINED], object)
    p = model.document_probabilities(buf, offsets) if model else np.zeros((len(offsets) - 1, 0))
    p = np.column_stack([p, np.full(len(p), 1e-9)])
    best = np.where(letters, p.argmax(1), len(names) - 1)
    return names[best], np.where(letters, np.clip(p[np.arange(len(p)), best], 0, 1), 0.0)


def predict(docs: DataFrame, model: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score for every row, from its whole text.

    A null text or one without a letter is ``und`` with score 0.
    """
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offsets in text_blocks(batches, "text"):
            letters = np.array(batch.column("has_letter").to_pylist(), bool)
            lang, score = best_language(model, letters, buf, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.withColumn("has_letter", F.col("text").rlike(r"\p{L}")).mapInArrow(
        tag, f"doc_id {id_type}, lang_pred string, score double")


def keep_determined(docs: DataFrame, model: ByteTagger | None, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The rows whose text has a language, all columns kept; ``lang_col`` names the language of the text.

    Every text passes through the model.  A given language stays unless more than
    CLEAR of the text's score is another's; a missing one is filled.  Rows with a
    null text or one without a letter go, and without a model those without a given
    language too.  Repeated rows stay as they are.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offsets in text_blocks(batches, text_col):
            found, score = best_language(model, np.ones(batch.num_rows, bool), buf, offsets)
            at = batch.schema.get_field_index(lang_col)
            given = np.array(batch.column(at).to_pylist(), object)
            missing = np.array([g is None for g in given], bool)
            lang = np.where(missing | (score > CLEAR), found, given)
            columns = [pa.array(lang, pa.string()) if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(
                pa.array(~missing | (found != UNDETERMINED), pa.bool_()))

    return docs.filter(F.col(text_col).rlike(r"\p{L}")).mapInArrow(name, docs.schema)


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_documents(spark, root)
    model = train_on(docs.filter(id_fold("doc_id", 5) != 0))
    return predict(docs, model).select(
        "doc_id", F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")

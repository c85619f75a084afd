"""Text quality classifier: a convolutional network over bytes.

Every byte becomes a short vector; learned filters read eight bytes at a time in
steps of four.  A chunk of a few hundred bytes is described by the mean and the
maximum of each filter over it (means tell repeated text from varied text), and a
hidden layer turns that into the chunk's log-odds of being junk.  Chunks overlap by
half and cover the whole text; the worst one decides, and the score is the
probability that the text is good.

Defined cases: NULL and empty texts score like a single zero byte; with labels of
one class only, or none, every text scores the share of good labels (1 without
any); repeated rows give repeated results; extra columns are ignored or, in
:func:`keep_good`, kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.labelled import is_held_out, training_texts
from yardline.sources.tables import read_table

SPAN, STEP = 8, 4  # bytes that a filter reads, and between two readings
BLOCK = 32  # readings in a block; a chunk is two blocks
EMBEDDING, FILTERS, HIDDEN = 6, 24, 24
SLAB = 1 << 18  # bytes of a long text worked on at once, a multiple of STEP * BLOCK
PER_CLASS = 2000  # labelled documents of each class to train on, at most
ROUNDS, STEPS, BATCH, RATE = 6, 150, 128, 0.004
THRESHOLD = 0.3


def encode(text: str | None) -> np.ndarray:
    """Bytes of a text, filled up with zero bytes to whole readings, at least one."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([data, np.zeros(max(SPAN - len(data), -len(data) % STEP), np.uint8)])


class ByteNetwork:
    """Weights of the network and its passes forward and back."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        shapes = {"embedding": (256, EMBEDDING), "filters": (SPAN * EMBEDDING, FILTERS), "shift": (FILTERS,),
                  "hidden": (2 * FILTERS, HIDDEN), "hidden_shift": (HIDDEN,), "out": (HIDDEN,), "bias": (1,)}
        self.weights = {name: (random.normal(0, 1 if name == "embedding" else (2 / shape[0]) ** 0.5, shape)
                               if len(shape) > 1 or name == "out" else np.zeros(shape)).astype(np.float32)
                        for name, shape in shapes.items()}
        self.constant: float | None = None  # log-odds of junk where there was nothing to learn

    def _blocks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums and maxima of the filters over each block, and its number of readings."""
        w, found = self.weights, []
        for at in range(0, max(len(data) - SPAN + 1, 1), SLAB):
            part = data[at:at + SLAB + SPAN - STEP]
            count = (len(part) - SPAN) // STEP + 1
            vectors = w["embedding"][part]
            read = np.empty((count, FILTERS), np.float32)
            for k in range(0, SPAN, STEP):  # readings that do not overlap are rows of one matrix
                rows = (len(part) - k) // SPAN
                read[k // STEP::SPAN // STEP] = vectors[k:k + rows * SPAN].reshape(rows, SPAN * EMBEDDING) @ w["filters"]
            np.maximum(read + w["shift"], 0, out=read)
            starts = np.arange(0, count, BLOCK)
            found.append((np.add.reduceat(read, starts), np.maximum.reduceat(read, starts),
                          np.diff(np.append(starts, count))))
        return tuple(np.concatenate(x) for x in zip(*found))

    def chunk_odds(self, data: np.ndarray) -> np.ndarray:
        """Log-odds of junk of every chunk of a text."""
        sums, peaks, counts = self._blocks(data)
        if len(counts) > 1:
            sums, peaks, counts = sums[1:] + sums[:-1], np.maximum(peaks[1:], peaks[:-1]), counts[1:] + counts[:-1]
        pooled = np.hstack([sums / counts[:, None], peaks])
        w = self.weights
        return np.maximum(pooled @ w["hidden"] + w["hidden_shift"], 0) @ w["out"] + w["bias"]

    def score(self, text: str | None) -> float:
        """Probability that a text is good."""
        odds = self.chunk_odds(encode(text)).max() if self.constant is None else self.constant
        return float(1 / (1 + np.exp(np.clip(odds, -50, 50))))

    def slopes(self, data: np.ndarray, real: np.ndarray, junk: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss for chunks (n x bytes) whose first ``real`` readings count."""
        w, n = self.weights, len(data)
        windows = np.lib.stride_tricks.sliding_window_view(data, SPAN, axis=1)[:, ::STEP]
        seen = w["embedding"][windows].reshape(-1, SPAN * EMBEDDING)
        mask = np.arange(windows.shape[1]) < real[:, None]
        read = np.maximum(seen @ w["filters"] + w["shift"], 0).reshape(n, -1, FILTERS) * mask[:, :, None]
        top = read.argmax(1)
        pooled = np.hstack([read.sum(1) / real[:, None], read.max(1)])
        inner = np.maximum(pooled @ w["hidden"] + w["hidden_shift"], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ w["out"] + w["bias"], -50, 50))) - junk) / n
        on_inner = np.outer(error, w["out"]) * (inner > 0)
        on_pooled = on_inner @ w["hidden"].T
        on_read = np.repeat((on_pooled[:, :FILTERS] / real[:, None])[:, None], read.shape[1], 1)
        np.put_along_axis(on_read, top[:, None], np.take_along_axis(on_read, top[:, None], 1)
                          + on_pooled[:, None, FILTERS:], 1)
        on_read = (on_read * (read > 0)).reshape(-1, FILTERS)
        on_seen, flat = (on_read @ w["filters"].T).reshape(-1, EMBEDDING), windows.reshape(-1)
        return {"embedding": np.column_stack([np.bincount(flat, on_seen[:, k], 256) for k in range(EMBEDDING)]),
                "filters": seen.T @ on_read, "shift": on_read.sum(0), "hidden": pooled.T @ on_inner,
                "hidden_shift": on_inner.sum(0), "out": inner.T @ error, "bias": error.sum(keepdims=True)}


def train(texts: list[str], labels: np.ndarray) -> ByteNetwork:
    """Fit the network to texts with labels 1 (good) and 0 (junk).

    In every round each text gives the chunk that looks worst so far; good texts
    also give a chunk at random, as all of theirs are good.
    """
    network = ByteNetwork()
    if len(set(labels.tolist())) < 2:
        good = min(max(float(labels.mean()) if len(labels) else 1.0, 1e-6), 1 - 1e-6)
        network.constant = float(np.log((1 - good) / good))
        return network
    random, data = np.random.default_rng(1), [encode(t) for t in texts]
    length = 2 * BLOCK * STEP + SPAN - STEP
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.weights.items()}
    step = 0
    for turn in range(ROUNDS):
        chunks, real, junk = [], [], []
        for d, label in zip(data, labels):
            blocks = max((len(d) - SPAN) // STEP // BLOCK, 1)  # chunks in the text
            worst = int(network.chunk_odds(d).argmax()) if turn else int(random.integers(blocks))
            for k in {worst} if label == 0 else {worst, int(random.integers(blocks))}:
                piece = d[k * BLOCK * STEP:k * BLOCK * STEP + length]
                chunks.append(np.pad(piece, (0, length - len(piece))))
                real.append((len(piece) - SPAN) // STEP + 1)
                junk.append(1 - label)
        chunks, real, junk = np.array(chunks), np.array(real), np.array(junk)
        classes = [np.nonzero(junk == y)[0] for y in (0, 1)]
        for _ in range(STEPS):
            step += 1
            chosen = np.concatenate([random.choice(c, BATCH // 2) for c in classes])
            for name, slope in network.slopes(chunks[chosen], real[chosen], junk[chosen]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                network.weights[name] -= RATE * (1 - turn / ROUNDS) * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return network


def quality(text: Column | str, network: ByteNetwork) -> Column:
    """Column of texts to a column of the probability that they are good."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([network.score(x) for x in batch], dtype=float)
    return scores(text)


def score_documents(documents: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text."""
    scored = documents.select("doc_id", is_held_out("doc_id").alias("held_out"), quality("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(documents: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``documents`` whose text scores at least ``threshold``."""
    return documents.where(quality("text", network) >= threshold)


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The network trained on a bounded sample of labelled documents."""
    return train(*training_texts(documents, labels, "quality", PER_CLASS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from the ``labels`` that are not held out."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return score_documents(documents, learn_quality(documents, labels))

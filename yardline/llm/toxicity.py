"""Toxicity classifier on subword bags.

A word is the mean of the vectors of its character n-grams, a passage the mean of
its words, and a linear softmax on that mean tells toxic from other passages.  All
vectors and the softmax are trained together.  A misspelt or new word shares most
n-grams with words seen before, and so their vectors.

A document is as toxic as its most toxic passage; passages of a few dozen words
overlap by half and cover the whole text, so one insult counts as much in a long
text as in a short one.  Training first looks at whole documents, then at the
passage of each that scores highest.

Defined cases: NULL and empty texts get the score of a text without known words;
with labels of one class only, or none, every text scores the share of toxic labels
(0 without any); repeated rows give repeated results; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.labelled import is_held_out, training_texts
from yardline.sources.tables import read_table

BUCKET_BITS = 17  # n-grams share vectors by a hash of this many bits
GRAMS = (3, 4, 5)  # bytes
WIDTH = 4  # numbers in a vector
PASSAGE = 32  # words; passages begin every half of that
LEAST_DOCUMENTS = 4  # n-grams of fewer training documents get no vector
PER_CLASS = 2000  # labelled documents of each class to train on, at most
STEPS, WHOLE_STEPS, REFRESH, BATCH = 500, 150, 10, 256
RATES = 0.1, 0.01, 0.02  # step sizes of vectors, softmax and its constants
KEPT_WORDS, LONGEST_WORD, TEXTS_AT_ONCE = 400_000, 64, 200
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def words_of(text: str | None) -> list[str]:
    """Lower-case words; one repeated in a row counts once, one beyond all measure is cut up."""
    words = [w for w, _ in groupby((text or "").lower().split())]
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all ``words``, and the position of the word each is from."""
    marked = "".join(f"<{w.strip(PUNCTUATION)}>\0" for w in (x.replace("\0", " ") for x in words))
    codes = np.frombuffer(marked.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    word = np.cumsum(codes == 0)
    buckets, owners = [], []
    for n in GRAMS:
        count = max(len(codes) - n + 1, 0)
        mixed = np.full(count, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ codes[k:k + count]) * np.uint32(16777619)
        inside = (word[:count] == word[n - 1:]) & (codes[:count] > 0)
        buckets.append((mixed[inside] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
        owners.append(word[:count][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def word_means(odds: np.ndarray, words: list[str]) -> np.ndarray:
    """Mean over the n-grams of each word of what they add to the log-odds."""
    buckets, owners = subwords(words)
    return np.bincount(owners, odds[buckets], len(words)) / np.maximum(np.bincount(owners, minlength=len(words)), 1)


def passages(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of word values over overlapping passages as shares of a full one, and their starts."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=float)))
    starts = np.append(np.arange(0, max(len(values) - PASSAGE, 0), PASSAGE // 2), max(len(values) - PASSAGE, 0))
    return (total[np.minimum(starts + PASSAGE, len(values))] - total[starts]) / PASSAGE, starts


class SubwordModel:
    """A trained classifier, reduced to what each n-gram adds to the log-odds."""

    def __init__(self, odds: np.ndarray, bias: float) -> None:
        self.odds, self.bias = odds.astype(np.float32), float(bias)
        self._known: dict[str, float] = {}

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability for each text that its most toxic passage is toxic."""
        found, rest = [], iter(texts)
        while some := [words_of(t) for t in islice(rest, TEXTS_AT_ONCE)]:
            if len(self._known) > KEPT_WORDS:
                self._known.clear()
            new = [*(set(chain.from_iterable(some)) - self._known.keys())]
            if new:
                self._known.update(zip(new, word_means(self.odds, new).tolist()))
            look_up = self._known.__getitem__
            found += [passages(np.fromiter(map(look_up, words), float, len(words)))[0].max() for words in some]
        return (1 / (1 + np.exp(-np.clip(np.array(found) + self.bias, -50, 50)))).tolist()


def train(texts: list[str], labels: np.ndarray) -> SubwordModel:
    """Fit n-gram vectors and softmax together to texts with 0/1 labels, by Adam steps."""
    if len(set(labels.tolist())) < 2:
        share = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-6), 1 - 1e-6)
        return SubwordModel(np.zeros(1 << BUCKET_BITS), np.log(share / (1 - share)))
    numbers: dict[str, int] = {}
    documents = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)], int) for t in texts]
    buckets, owners = subwords([*numbers])
    sizes = np.maximum(np.bincount(owners, minlength=len(numbers)), 1)  # n-grams of each word
    firsts = [np.unique(d) for d in documents]

    def listed(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams in ``keep``, numbered and by word, how many each word has, where they end."""
        chosen = keep[buckets]
        order = np.argsort(owners[chosen], kind="stable")
        kept = np.bincount(owners[chosen], minlength=len(numbers))
        return (np.cumsum(keep) - 1)[buckets[chosen][order]], kept, np.cumsum(kept)

    def grams_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the n-grams of ``words`` and the position in ``words`` each is from."""
        position = np.repeat(np.arange(len(words)), kept[words])
        return grams[np.arange(len(position)) + (ends[words] - np.cumsum(kept[words]))[position]], position

    trained = np.ones(1 << BUCKET_BITS, bool)
    grams, kept, ends = listed(trained)
    frequency = np.zeros(len(trained), int)
    for words in firsts:
        frequency[np.unique(grams_of(words)[0])] += 1
    trained = frequency >= min(LEAST_DOCUMENTS, len(texts) // 100 + 2)
    grams, kept, ends = listed(trained)

    random = np.random.default_rng(0)
    vectors, bias = np.zeros((trained.sum(), WIDTH)), np.zeros(2)
    softmax = random.normal(0, 1, (WIDTH, 2))
    state = [[np.zeros_like(p), 0.0] for p in (vectors, softmax, bias)]
    truth, classes = np.column_stack([1 - labels, labels]), [np.nonzero(labels == y)[0] for y in (0, 1)]
    bags = firsts
    for step in range(1, STEPS + 1):
        if step > WHOLE_STEPS and step % REFRESH == 0:  # of each document the most toxic passage so far
            odds = vectors @ (softmax[:, 1] - softmax[:, 0])
            values = np.bincount(np.repeat(np.arange(len(sizes)), kept), odds[grams], len(sizes)) / sizes
            best = [starts[sums.argmax()] for sums, starts in (passages(values[d]) for d in documents)]
            bags = [d[b:b + PASSAGE] for d, b in zip(documents, best)]
        chosen = np.concatenate([random.choice(c, BATCH // 2) for c in classes])  # as many of either class
        lengths = np.array([len(bags[i]) for i in chosen])
        words = np.concatenate([bags[i] for i in chosen])
        gram, position = grams_of(words)
        bag = np.repeat(np.arange(len(chosen)), lengths)[position]
        share = 1 / (sizes[words][position] * np.maximum(lengths, PASSAGE)[bag])  # of an n-gram in its bag
        means = np.column_stack([np.bincount(bag, vectors[gram, k] * share, len(chosen)) for k in range(WIDTH)])
        logits = means @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - truth[chosen]) / len(chosen)
        back = error @ softmax.T
        on_grams = np.column_stack([np.bincount(gram, back[bag, k] * share, len(vectors)) for k in range(WIDTH)])
        # steps are scaled by one size for all n-grams, so that those which tell the classes
        # apart again and again move most, not those of a single document
        for value, slope, rate, past in zip((vectors, softmax, bias), (on_grams, means.T @ error, error.sum(0)),
                                            RATES, state):
            past[0] += 0.1 * (slope - past[0])
            past[1] += 0.01 * (float((slope ** 2).mean()) - past[1])
            value -= rate * past[0] / (1 - 0.9 ** step) / (np.sqrt(past[1] / (1 - 0.99 ** step)) + 1e-12)
    odds = np.zeros(len(trained))
    odds[trained] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return SubwordModel(odds, bias[1] - bias[0])


def score_documents(documents: DataFrame, model: SubwordModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()), dtype=float)

    scored = documents.select("doc_id", is_held_out("doc_id").alias("held_out"), scores("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` that are not held out."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return score_documents(documents, train(*training_texts(documents, labels, "toxic", PER_CLASS)))

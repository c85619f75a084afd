"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from yardline.llm import collocations
from yardline.llm.collocations import PhraseTrie


def plain_collocations(rows, min_count, top):
    """All phrases counted in dictionaries, as the definition reads."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(p in (q[:-1], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_against_plain_counts(spark):
    rng = random.Random(3)
    vocabulary = ["New", "york", "city", "the", "of", "é", "ß\x1c", "\xa0x", "10", "日本", "-", "rare"] + [f"w{i}" for i in range(20)]
    rows = []
    for _ in range(300):
        words = rng.choices(vocabulary, [9, 9, 5, 30, 20, 5, 5, 5, 5, 5, 5, 1] + [2] * 20, k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    rows += [("en", None), (None, ""), ("fr", "a a a a a a a a a a a a"), ("en", "new york city " * 40)] + rows[:5]
    documents = spark.createDataFrame(rows, "lang string, text string")
    for top in (2000, 7):
        found = collocations.collocations(documents, 10, top).collect()
        assert sorted(tuple(r) for r in found) == plain_collocations(rows, 10, top)


def test_more_tries_than_one(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 3)
    rows = [("en", "one two three four five six. two three, six one two")] * 12
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), 10, 50).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 10, 50)


def test_trie_counts_all_phrases():
    rng = np.random.default_rng(4)
    codes = np.concatenate([rng.integers(0, 30, 5000), np.zeros(3)]).astype(np.uint64)
    phrases = np.unique(rng.integers(1, 30, (900, 3)), axis=0).astype(np.uint64)
    phrases[::3, 2] = 0
    phrases = np.unique(phrases, axis=0)
    trie = PhraseTrie(phrases)
    found = dict(zip(map(tuple, trie.phrases.tolist()), trie.visits(codes)[trie.ends].tolist()))
    seen = Counter()
    text = codes.tolist()
    for i in range(5000):
        seen[tuple(text[i:i + 3])] += 1
        seen[*text[i:i + 2], 0] += text[i + 1] > 0
    pairs_before_zero = {p: sum(text[i:i + 2] == list(p[:2]) for i in range(5000)) for p in found if p[2] == 0}
    assert found == {p: pairs_before_zero.get(p, seen[p]) for p in found}


def test_exact_scores(spark):
    big = 3_000_000_019
    row = spark.range(1).select(collocations.cut_score(*[collocations.F.lit(x) for x in (big, big + 1, big + 5)]).alias("s")).first()
    assert row["s"] == 1_000_000 * big * big // ((big + 1) * (big + 5))


def test_odd_documents(odd_documents, no_documents):
    assert collocations.collocations(odd_documents, 1).count() > 0
    assert collocations.collocations(no_documents).count() == 0


def test_trie_with_wide_states_counts_exactly():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 1 << 63, 5000, dtype=np.uint64)

    def drawn(n):  # some words are followed by thousands of others
        return words[np.minimum((rng.pareto(0.6, n) * 3).astype(np.int64), 4999)]
    third = drawn(100_000)
    third[::2] = 0
    trie = PhraseTrie(np.unique(np.stack([drawn(100_000), drawn(100_000), third], 1), axis=0))
    text = drawn(50_000).tolist()
    seen = Counter((a, b, 0) for a, b in zip(text, text[1:])) + Counter(zip(text, text[1:], text[2:]))
    found = trie.visits(np.array([*text, 0, 0, 0], np.uint64))[trie.ends]
    assert found.tolist() == [seen[tuple(phrase)] for phrase in trie.phrases.tolist()]


def test_tries_are_built_by_tasks(spark, monkeypatch):
    """All candidates in one process would fill its memory."""
    def built_here(*_):
        raise AssertionError("a trie was built outside the tasks")
    rows = [("en", "one two three four five six. two three, six one two")] * 12
    documents = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(collocations.PhraseTrie, "_place", built_here)
    found = collocations.collocations(documents, 10, 50).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 10, 50)

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from yardline.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(rng: random.Random, letters: str, count: int) -> dict[str, int]:
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(count)}
    for word in [*words]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:]}
    return {w: 3 * 2 ** rng.randint(0, 8) for w in words if len(w) >= 5}


@pytest.mark.parametrize("letters, count", [("abc", 150), ("abcdeéÿ×", 200)])
def test_against_all_pairs(spark, letters, count):
    counts = made_up_words(random.Random(5), letters, count)
    found = sv.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_variants(counts)


def test_composed_pairs_are_listed_once():
    words = sorted({"", "a", "b", "aa", "ab", "aab", "aaab", "bab", "x" * 3000, "x" * 3001, "x" * 2999 + "y"})
    pairs = [frozenset(p) for p in sv.near_pairs(words)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_vocabulary(spark, odd_documents, no_documents):
    # made-up words; only A to Z lose their capitals
    texts = ["Colour colouR, COLOUR×s éTUDE-Étude étude étude", "x colour1étude ÉTUDE Œuvre œuvre", None, "", "naïveté日naïveté naïveté"]
    found = sv.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"), min_count=1).collect()
    assert {r["word"]: r["n"] for r in found} == Counter(
        ["colour"] * 3 + ["colour×s", "étude", "étude", "étude", "étude", "Étude", "Étude", "naïveté", "naïveté", "naïveté"]) \
        + Counter(["uvre"] * 0)
    assert sv.spelling_variants(sv.vocabulary(odd_documents)).count() > 0
    assert sv.spelling_variants(sv.vocabulary(no_documents)).count() == 0


def test_words_are_passed_on_before_they_fill_a_tasks_memory():
    letters = "abcdefghijklmnopqrst"
    words = ["".join(letters[i // 20 ** k % 20] for k in range(5)) for i in range(200_000)]
    texts = pd.DataFrame({"text": [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)] * 2})
    frames = list(sv.counted_words(iter([texts])))
    assert max(map(len, frames)) < 70_000
    assert pd.concat(frames).groupby("word")["n"].sum().to_dict() == dict.fromkeys(words, 2)

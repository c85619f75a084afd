"""Spelling variants: words of a vocabulary that are one edit apart, grouped by their commonest form.

The vocabulary is an automaton that accepts its words.  Composed with a transducer that
inserts, deletes or replaces exactly one character, and with the vocabulary again, it
accepts the pairs of words one edit apart.

The composition is cut by initial states, so that no machine holds the whole vocabulary.
An edit falls either into the first half of a word or into the second, so two near words
share the other half.  Words with a half in common meet in one group; an automaton of the
halves that differ is minimised, composed and its accepted pairs listed.

Defined cases: NULL texts have no words; repeated rows count again; of equally common forms
the smallest in code-point order is taken; words of any length are whole; extra columns are
ignored; an empty vocabulary has no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.session import pin

MIN_LENGTH, MIN_COUNT = 5, 3  # code points and occurrences of a word in the vocabulary
AHEAD = 2  # a form is at least this many times as common as the word
HELD = 1 << 16  # distinct words or pairs of words that a task holds before it passes them on

#: The letters A to Z, a to z and U+00C0 to U+00FF in Latin-1, A to Z in lower case; blanks for the rest.
LETTERS = bytes((c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32) for c in range(256))


def letter_runs(text: str) -> bytes:
    """The text with one byte for each code point: letters (A to Z in lower case), blanks for all others."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def texts_in(batch: pd.DataFrame) -> Iterable[str]:
    return batch["text"]


def counted_words(batches: Iterator[pd.DataFrame], min_length: int = MIN_LENGTH,
                  texts: Callable[[pd.DataFrame], Iterable[str]] = texts_in) -> Iterator[pd.DataFrame]:
    """``word, n``: runs of letters in the texts, some at a time; a word may come again."""
    def frame() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in texts(batch):
            counts.update(w for w in letter_runs(text).split() if len(w) >= min_length)
            if len(counts) >= HELD:
                yield frame()
                counts.clear()
    if counts:
        yield frame()


def vocabulary(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
               texts: Callable[[pd.DataFrame], Iterable[str]] = texts_in, needs: tuple[str, ...] = ()) -> DataFrame:
    """``word, n``: runs of letters in the texts, A to Z in lower case, with their occurrences.

    ``texts`` can edit the texts of a batch, one at a time, on their way to the count; it is
    given the column ``text`` and those that it ``needs``.
    """
    words = documents.where("text is not null").select("text", *needs).mapInPandas(
        lambda batches: counted_words(batches, min_length, texts), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """Minimal deterministic automaton that accepts ``words``, which are sorted and distinct.

    ``arcs[state]`` maps characters to states, ``final`` holds the states in which words end.
    """

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.final: set[int] = set()
        known: dict[tuple, int] = {}
        path, last = [0], ""  # states along the word added last, not yet merged with equal ones

        def merge(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                same = known.setdefault((state in self.final, *self.arcs[state].items()), state)
                self.arcs[path[-1]][last[len(path) - 1]] = same

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            merge(shared)
            for character in word[shared:]:
                self.arcs.append({})
                self.arcs[path[-1]][character] = len(self.arcs) - 1
                path.append(len(self.arcs) - 1)
            self.final.add(path[-1])
            last = word
        merge(0)
        self.start = 0


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of ``words`` (sorted, distinct) that one inserted, deleted or replaced character sets apart.

    Walks through the acceptor composed with a one-edit transducer and the acceptor again.
    Before the edit both sides read the same, so they share a state; the edit is placed where
    the words first differ, which gives each pair once.
    """
    machine = Acceptor(words)
    arcs, final = machine.arcs, machine.final

    def spelled(path: tuple | None) -> str:
        characters = []
        while path:
            path, character = path
            characters.append(character)
        return "".join(reversed(characters))

    open_states: list[tuple[int, tuple | None]] = [(machine.start, None)]
    while open_states:
        state, path = open_states.pop()
        leaving = arcs[state]
        open_states += [(to, (path, c)) for c, to in leaving.items()]
        edits = [(one, other, a, b, None) for (a, one), (b, other) in combinations(leaving.items(), 2)]  # replaced
        edits += [(state, to, "", c, c) for c, to in leaving.items()]  # inserted
        for one, other, a, b, barred in edits:
            both = [(one, other, None)]
            while both:
                one, other, rest = both.pop()
                if one in final and other in final:
                    before, after = spelled(path), spelled(rest)
                    yield before + a + after, before + b + after
                both += [(to, arcs[other][c], (rest, c)) for c, to in arcs[one].items() if c in arcs[other] and c != barred]
                barred = None  # only the first character after an insertion has to differ from it


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for every word of ``words`` (word, n) and each near word of it."""
    length, half = F.length("word"), F.floor(F.col("size") / 2).cast("int")
    meet = F.when(F.col("head"), half).otherwise(length - F.col("size") + half)  # where the halves of the word meet
    start, end = F.substring("word", F.lit(1), meet), F.substring("word", meet + 1, length)
    # the pair's shorter word decides on the halves: a word is the shorter one, or one longer
    groups = (words.withColumn("size", F.explode(F.array(length, length - 1)))
                   .withColumn("head", F.explode(F.array(F.lit(True), F.lit(False))))
                   .select("head", "size", "n", F.when(F.col("head"), start).otherwise(end).alias("shared"),
                           F.when(F.col("head"), end).otherwise(start).alias("rest")))
    key = ["head", "size", "shared"]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in [*key, "rest", "n"])))
        found = []
        for (head, _, shared), group in groupby(rows, lambda row: row[:3]):
            counts = {row[3]: row[4] for row in group}
            if len(counts) == 1:
                continue
            for pair in near_pairs(list(counts)):
                one, other = ((shared + x if head else x + shared) for x in pair)
                found += [(one, other, counts[pair[1]]), (other, one, counts[pair[0]])]
            if len(found) >= HELD:
                yield pd.DataFrame(found, columns=["word", "other", "other_n"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "other", "other_n"])

    met = groups.repartition(*key).sortWithinPartitions(*key, "rest")
    return met.mapInPandas(listed, "word string, other string, other_n long").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): the last word reached from each over its forms.

    Each pass doubles the steps taken.  Forms grow more common at every step, so there are
    no circles and few passes.
    """
    ahead = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = pin(ahead.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ahead = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a vocabulary (word, n).

    ``form`` is the commonest near word, if it is at least ``ahead`` times as common as the
    word; ``root`` is the last word on the way from form to form, ``n_near`` the number of
    near words.
    """
    words = pin(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    chosen = F.col("form_n") >= ahead * F.col("n")
    formed = pin(joined.select("word", F.when(chosen, F.col("best.form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(chosen, F.col("form_n")).alias("form_n")))
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""SimHash groups against a comparison of all pairs, MinHash against exact sets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from yardline import session
from yardline.llm import components, minhash, simhash_groups
from yardline.llm.components import connected_components


def brute_force_groups(codes: list[int]) -> list[int]:
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_any_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 64, 3000, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)) for _ in codes], np.uint64)

    def by_row(values):
        found = [set() for _ in values]
        for row, key, side in zip(*(x.tolist() for x in simhash_groups.link_keys(values))):
            found[row].add((key, side))
        return found

    for a, b in zip(by_row(codes), by_row(codes ^ flips)):
        assert any((key, {0: 0, 1: 2, 2: 1}[side]) in b for key, side in a)


def test_links_match_all_pairs(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains and dense groups of near fingerprints
        codes.append(rng.choice(codes[:90]) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    codes = sorted(set(codes))
    signed = [c - (c >> 63 << 64) for c in codes]
    found = simhash_groups.link_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    roots = {r["code"]: r["root"] for r in found}
    assert len(found) == len(roots)
    names = {}
    for code, group in zip(signed, brute_force_groups(codes)):
        assert names.setdefault(group, roots.get(code, code)) == roots.get(code, code)
    assert len(set(names.values())) == len(names)


def test_groups_of_odd_rows(odd_documents, no_documents):
    rows = simhash_groups.grouped_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows}
    assert groups[2] == groups[3] == ("0" * 16, 2)
    assert groups[6][1] == groups[1][1] == 1 and groups[4][1] == 4
    assert simhash_groups.grouped_documents(no_documents).count() == 0
    kept = simhash_groups.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 4]
    assert simhash_groups.keep_one_of_each(no_documents).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **dict.fromkeys(range(1, 41), 1), **dict.fromkeys((100, 101, 102), 100)}


def test_stars_are_stored_once_and_read_by_few_tasks(spark, monkeypatch):
    stored = []

    def pin(df, *args):
        stored.append(session.pin(df, *args))
        return stored[-1]
    monkeypatch.setattr(components, "pin", pin)
    links = spark.createDataFrame([(1, k) for k in range(2, 50)] + [(60, 61)], "a long, b long").repartition(40)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 50), 1), 60: 60, 61: 60}
    assert [df.rdd.getNumPartitions() for df in stored] == [1]


def test_fingerprints_estimate_similarity():
    words = [f"w{i}" for i in range(600)]
    one, other = " ".join(words), " ".join(words[:450] + [f"v{i}" for i in range(150)])
    exact = minhash.jaccard(one, other)
    assert abs(exact - 446 / (2 * 596 - 446)) < 1e-9
    assert abs(minhash.likeness(minhash.fingerprint(one), minhash.fingerprint(other)) - exact) < 0.2
    assert minhash.fingerprint(None) == minhash.fingerprint(" \n") != minhash.fingerprint("a")


def test_sketches_tell_similar_texts():
    def sketched(text):
        return np.frombuffer(minhash.sketch(text), "<u4")
    for size in (40, 5000):  # whole shingle sets, and cut ones
        words = [f"w{i}" for i in range(size)]
        near, far = (" ".join(words[:size - size // part] + ["x"] * (size // part)) for part in (20, 3))
        texts = [" ".join(words), near, far, None]
        found = minhash.may_be_similar(sketched(texts[0]), np.array([sketched(t) for t in texts]))
        assert found.tolist() == [minhash.jaccard(texts[0], t) >= minhash.SIMILAR for t in texts] == [True, True, False, False]


def test_edited_copies_of_one_text_are_grouped(spark):
    rng = np.random.default_rng(9)
    texts = []
    for source in range(3):  # made-up texts; two copies of one differ from each other more than from their source
        words = [f"s{source}w{i}" for i in range(400)]
        texts.append(" ".join(words))
        for copy in range(40):
            edited = words.copy()
            for at in rng.choice(400, 8, replace=False):
                edited[at] = f"c{copy}x{at}"
            texts.append(" ".join(edited))
    order = rng.permutation(len(texts))
    rows = [(int(i), texts[k]) for i, k in enumerate(order)]
    found = {r["id"]: r["group_id"] for r in minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    reached = {i: i for i, _ in rows}
    for a, one in rows:  # every pair, by brute force
        for b, other in rows[:a]:
            if reached[a] != reached[b] and minhash.jaccard(one, other) >= minhash.SIMILAR:
                low, high = sorted((reached[a], reached[b]))
                reached = {k: low if v == high else v for k, v in reached.items()}
    sizes = Counter(reached.values())
    assert found == {k: v for k, v in reached.items() if sizes[v] > 1}


def test_alike_texts_inside_a_crowded_band_meet(spark):
    marks = np.random.default_rng(3).integers(0, 1 << 16, (300, minhash.HASHES)).astype("<u2")
    marks[:, :minhash.BAND] = 7  # all agree in the first band
    marks[201] = marks[100]
    marks[201, minhash.BAND::minhash.BAND] += 1  # alike, but equal in no other band
    marked = spark.createDataFrame([(i, m.tobytes()) for i, m in enumerate(marks)], "id long, mark binary")
    texts = spark.createDataFrame([(i, f"text of {i if i != 201 else 100} and no other") for i in range(300)], "id long, text string")
    ends = {tuple(r) for r in minhash.candidate_pairs(marked).collect()}
    assert (201, 100) not in ends and len(ends) == 2 * 298 + 1
    apart, joined = (spark.createDataFrame(rows, "node long, component long") for rows in ([], [(100, 100), (201, 100)]))
    assert [tuple(r) for r in minhash.pairs_between_groups(minhash.mixed_blocks(marked, apart), texts).collect()] == [(201, 100)]
    assert minhash.pairs_between_groups(minhash.mixed_blocks(marked, joined), texts).isEmpty()


def test_near_copies(spark, odd_documents, no_documents):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:299] + ["x"]), " ".join(reversed(words)), " ".join(words), "other words"]
    found = minhash.near_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r["id"]: r["group_id"] for r in found.collect()} == {0: 0, 1: 0, 3: 0}
    groups = {r["id"]: r["group_id"] for r in minhash.near_copies(odd_documents).collect()}
    assert groups[1] == groups[6] == 1 and 4 not in groups
    assert minhash.near_copies(no_documents).count() == 0

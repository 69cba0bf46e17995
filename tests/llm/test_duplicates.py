"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from marketlake.llm.components import components
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.near_dedup import REGISTERS, near_duplicates, similar
from marketlake.llm.vector_dedup import linked_pairs, near_vectors


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def test_exact_duplicates(documents):
    texts = {1: "Same Text", 2: "same text", 3: "other", 4: None, 5: "", 6: "Éa", 7: "éa", 8: "x" * 200_000, 9: "X" * 200_000, 10: "same text"}
    got = {r["doc_id"]: r for r in exact_duplicates(documents(texts.items())).collect()}
    groups = {1: 10, 2: 10, 10: 10, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7, 8: 9, 9: 9}
    assert {i: r["keep_id"] for i, r in got.items()} == groups
    assert {i: r["group_size"] for i, r in got.items()} == {i: list(groups.values()).count(k) for i, k in groups.items()}
    assert all(r["kept"] == (i == r["keep_id"]) for i, r in got.items())
    assert got[1]["text_sha256"] == hashlib.sha256(b"same text").hexdigest()


def test_no_rows_and_odd_rows(documents):
    assert exact_duplicates(documents([])).count() == near_duplicates(documents([])).count() == 0
    odd = documents([(None, "a b c"), (None, "a b c"), (7, "a b c"), (8, "z"), (8, "z")]).selectExpr("*", "doc_id AS keep_id", "text AS digest")
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["kept"]) for r in exact_duplicates(odd).collect()) == [(0, 7, False), (0, 7, False), (7, 7, True), (8, 8, True), (8, 8, True)]
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates(odd).collect()) == [(0, 7), (0, 7), (7, 7), (8, 8), (8, 8)]


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(5)
    texts = {1000: None, 1001: "", 1002: " \n", 1003: "one two", 1004: "One  two", 1005: "two one"}
    for group in range(12):
        words = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(rng.choice([7, 30, 120, 600]))]
        for copy in range(12):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            for _ in range(max(1, len(words) // 80)):
                words[rng.randrange(len(words))] = f"changed{rng.randrange(9999)}"
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 20
    expected = smallest_reachable(sets, [x for x in links if sets[x[0]]])
    got = {r["doc_id"]: r for r in near_duplicates(documents(texts.items()), percent=85).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, x) for x in range(101, 140)] + [(300, 300), (139, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({x for link in links[:-2] for x in link} | {200}, links[:-2] + [(139, 200)])
    assert got == expected


@pytest.mark.parametrize("threshold", [0.5, 0.93])
def test_vector_links_match_brute_force(spark, threshold):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.standard_normal(16) * rng.choice([0.05, 0.3])], i % 2) for i in range(150)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 0)]
    expected, usable = dict.fromkeys([r[0] for r in rows], 0), rows[:150]
    unit = np.array([r[1] for r in usable]) / np.linalg.norm([r[1] for r in usable], axis=1)[:, None]
    links = [(a, b) for a in range(150) for b in range(a + 1, 150) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= threshold]
    for a, b in links:
        expected[a] += 1
        expected[b] += 1
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vectors(table, threshold).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == expected
    assert {i: r["component_id"] for i, r in got.items()} == smallest_reachable(expected, links)


def test_quantising_loses_no_pair():
    rng = np.random.default_rng(2)
    a, b = rng.standard_normal((2, 300, 8))
    cosines = (a / np.linalg.norm(a, axis=1)[:, None]) @ (b / np.linalg.norm(b, axis=1)[:, None]).T
    found = {(int(i), int(j)) for x, y in linked_pairs(a, b, 0.7) for i, j in zip(x, y, strict=True)}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(cosines >= 0.7)), strict=True))


def test_sketches_far_below_the_threshold_are_still_checked():
    one = np.arange(1, REGISTERS + 1, dtype=np.uint16)
    other = np.where(np.arange(REGISTERS) < 84, one, one + 1000).astype(np.uint16)  # 66 % agree, as one pair in 10,000 at 80 % does
    assert similar(0, np.stack([one, other]), np.array([1000, 1000]), np.array([1]), 0.8)[1].all()

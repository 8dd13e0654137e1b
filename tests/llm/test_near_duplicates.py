"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from servicelens.llm import near_duplicates
from servicelens.llm.components import components

from .conftest import shingles


def _brute(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, _ in rows}
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_groups_match_all_pairs(table, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(3)
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n", "a"), (3, "One word", "a"), (4, "one WORD", "b")]
    for group in range(6):
        words = prose(group, 150).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randint(0, 9)):
                copy[draw.randrange(150)] = f"new{draw.random()}"
            rows.append((len(rows), " ".join(copy), "a"))
    found = near_duplicates.near_duplicates(table(rows), size=4).collect()
    assert {r.doc_id: r.component_id for r in found} == _brute(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, 4)) for i, t, _ in rows}


def test_sketches_let_similar_sets_through():
    draw = np.random.default_rng(6)
    for union in (60, 150, 500, 3000):
        # Pairs at similarity 0.8: each set lacks a tenth of the union.
        sets = []
        for _ in range(2000):
            every, tenth = draw.integers(0, 1 << 64, union, dtype=np.uint64), union // 10
            sets += [np.sort(every[tenth:]), np.sort(every[:-tenth])]
        bits, held = near_duplicates.odd_sketches(
            np.concatenate(sets), np.cumsum([0] + [len(x) for x in sets]))
        sizes = np.full(2000, 2 * (union - union // 10))
        passed = near_duplicates.close(bits[::2], bits[1::2], sizes, held[::2] + held[1::2], 0.8)
        assert (~passed).mean() <= 0.002, union


def test_one_document_of_each_group_stays(table, prose):
    text = prose(1, 80)
    docs = table([(5, text, "a"), (6, text, "b"), (6, text, "b"), (None, text, "a"), (7, None, "a")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 5, 7] and kept.columns == docs.columns
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}

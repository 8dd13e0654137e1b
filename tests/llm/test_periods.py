"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from servicelens.llm import periods

from .conftest import WORD


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all of them."""
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list[str], runs: list) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic(seed: int) -> str:
    """Made-up words with stretches that repeat, some of them inside others."""
    r = random.Random(seed)
    out: list[str] = []
    for _ in range(r.randint(1, 6)):
        part = [r.choice("abcdefgh"[:r.randint(1, 8)]) for _ in range(r.choice([1, 2, 3, 5, 16, 17, 40, 70]))]
        repeated = (part * 9)[:int(len(part) * r.uniform(1, 7))]
        out += repeated if r.random() < 0.8 else (repeated + ["x"]) * r.randint(1, 5)
    return r.choice([" ", "\n", " \t "]).join(out)


def test_runs_equal_a_search_of_all_periods(spark, table):
    texts = [periodic(seed) for seed in range(120)]
    texts += ["a " * 3000, ("a " * 40 + "b ") * 30, "w " * 5, "é é é é é é", " ".join(map(str, range(500))) + " z" * 8,
              " ".join(str(i % 333) for i in range(1400)), "", None, " \n "]
    docs = table([(i, text, "s") for i, text in enumerate(texts)])
    rows = {r.doc_id: r for r in periods.without_periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        assert rows[i].collapsed == collapsed(words, runs)
        assert rows[i].n_words == len(words)


def test_convolution_gives_the_exact_differences():
    values = np.random.default_rng(5).integers(0, 900, (7, 3 * 64)).astype(np.uint64)
    found = periods._differences(values[:, :64], values[:, 64:])
    for d in range(64):
        gap = values[:, :64].astype(int) - values[:, 64 + d:128 + d].astype(int)
        assert (found[:, d] == (gap ** 2).sum(axis=1)).all()


def test_digests_of_the_longest_run(spark, table):
    rows = {r.doc_id: r for r in periods.run_digests(table([
        (1, "x a b a b a b a b y c d c d c d c d", "s"), (2, "plain words", "s"), (3, None, "s"), (None, "q " * 9, None),
    ])).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1][1:] == (2, 1, 8, 2, 4000, digest("1,8,2\n10,8,2\n"), digest("x a b y c d"))
    assert rows[2][1:] == (0, None, None, None, None, digest(""), digest("plain words"))
    assert rows[3][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[None][1:6] == (1, 0, 9, 1, 9000)

"""Vocabulary gaps of sources against plain counting with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from servicelens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def counted(rows, least: int, top: int) -> set:
    """The result for (lang, source, text) rows, by its definition."""
    counts: dict = defaultdict(lambda: defaultdict(Counter))
    docs: dict = defaultdict(Counter)
    for lang, source, text in rows:
        lang, found = lang or "", Counter(TERM.findall((text or "").translate(FOLD)))
        counts[lang][source or ""].update(found)
        docs[lang].update(found.keys())
    out = set()
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(c: Counter) -> dict:
            size = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // size for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for s, c in sources.items():
            pairs = [(sum(gap(each[s][t], q[t]) for t in kept), o) for o, q in each.items() if o != s]
            terms = [(gap(each[s][t], whole[t]), t) for t in kept if c[t] and each[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)
                        if part == "pair" or k < top}
    return out


def documents(spark, rows):
    """Rows with columns whose names clash with those used inside."""
    return spark.createDataFrame(
        [(i, *row, 1, "x") for i, row in enumerate(rows)],
        "doc_id long, lang string, source string, text string, count long, term string")


def test_gaps_equal_plain_counting(spark):
    r = random.Random(3)
    vocabulary = ["the", "The", "été", "ÉTÉ", "a1b", "x-y", "日本", "zoo", "né", "Zoo!", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(r.choice(["en", "fr", None]), r.choice(["s1", "s2", "s3", "é", None]),
             " ".join(r.choices(vocabulary[:r.randint(3, 30)], k=r.randint(0, 60)))) for _ in range(400)]
    rows += [("de", "lone", "ein Wort"), ("es", "a", None), ("es", "b", "..."), ("en", "quiet", "")]
    found = divergence.source_divergence(documents(spark, rows).repartition(5), least_docs=10, top=4).collect()
    assert {tuple(x) for x in found} == counted(rows, 10, 4)
    assert len(found) == len(set(found))


def test_no_documents(spark):
    assert divergence.source_divergence(documents(spark, [])).count() == 0


def test_large_counts_keep_whole_shares():
    import numpy as np
    count, size = np.array([0, 7, 10 ** 13, 10 ** 14]), np.array([3, 9, 10 ** 15, 10 ** 14 + 4])
    assert divergence._share(count, size).tolist() == [
        1 + 10 ** 9 * (int(c) + 2) // int(s) for c, s in zip(count, size)]


def test_small_blocks_give_the_same_frequencies(spark):
    rows = [("en", f"s{i % 3}", f"word{chr(97 + i % 9)} the The other {'again ' * i}") for i in range(60)]
    docs = documents(spark, rows).repartition(3)
    small, large = (divergence.term_frequencies(docs, 5, block).collect() for block in (7, 10 ** 6))
    assert sorted(small) == sorted(large) and len(small) == 12

"""Similar lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from servicelens.llm import fuzzy_lines


def _runs(line: str) -> frozenset:
    return frozenset(line[i:i + 5] for i in range(max(len(line) - 4, 1)))


def _removed(texts: dict[int, str | None]) -> dict[int, list[int]]:
    """Lines to drop, from comparing every line with every other one."""
    spots = [(d, at, line) for d in sorted(texts) for at, line in enumerate((texts[d] or "").split("\n"))
             if line.strip(" \t\n\v\f\r")]
    sets = [_runs(line) for _, _, line in spots]
    group = list(range(len(spots)))
    for j in range(len(spots)):
        for i in range(j):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {d: [] for d in texts}
    for i, (d, at, _) in enumerate(spots):
        if group[i] != i:
            gone[d].append(at)
    return gone


def _texts() -> dict[int, str | None]:
    """Made-up lines, many of them edited copies: groups that hang together
    only by a chain of edits, and groups of copies that are edited too much."""
    rng = random.Random(11)
    syllables = ["an", "the", "tion", "er", "ou", "ré", "st", "in", "blé", "😀"]

    def word() -> str:
        return "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))

    lines = []
    for _ in range(12):
        line = [word() for _ in range(rng.choice([6, 40, 90]))]
        for _ in range(12):
            lines.append(" ".join(line))
            copy = list(line)
            for _ in range(max(1, len(line) // 25)):
                copy[rng.randrange(len(copy))] = word()
            line = copy if rng.random() < 0.7 else line
    lines += ["ab", "ab", "abcd", "abcde", " \t", "", "{}", "x" * 5000, "x" * 4000]
    rng.shuffle(lines)
    texts = {d: "\n".join(lines[d::30]) for d in range(30)}
    return texts | {40: None, 41: "", 42: texts[3]}


def test_lines_equal_a_comparison_of_all_pairs(spark, table):
    texts = _texts()
    found = fuzzy_lines.repeated_lines(table([(d, t, "s") for d, t in texts.items()])).collect()
    assert {r.doc_id: r.removed_lines for r in found} == _removed(texts)


def test_blocks_of_a_bucket_are_all_compared(spark, table, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "BLOCK", 2)
    texts = _texts()
    found = fuzzy_lines.repeated_lines(table([(d, t, "s") for d, t in texts.items()])).collect()
    assert {r.doc_id: r.removed_lines for r in found} == _removed(texts)

"""Session and helpers of the training-data tests."""

from __future__ import annotations

import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered_words(text: str | None) -> list[str]:
    fold = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    return WORD.findall((text or "").translate(fold))


def shingles(text: str | None, size: int) -> frozenset:
    """Distinct word shingles; a shorter text is one shingle."""
    words = lowered_words(text)
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text, source) rows, with columns whose names
    clash with those the operators use."""
    def made(rows):
        return spark.createDataFrame(
            [(i, t, "en", s, 0, "x", 1) for i, t, s in rows],
            "doc_id long, text string, lang string, source string, n_chars long, component string, shard int")
    return made


@pytest.fixture(scope="session")
def prose():
    """Texts of different made-up words, so that none resembles another."""
    def written(seed: int, n: int) -> str:
        return " ".join(f"w{seed}x{k * 7919 % 10007}" for k in range(n))
    return written

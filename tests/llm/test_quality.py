"""Quality rules: measures, base rules and the cascade's verdict."""

from __future__ import annotations

import pyarrow as pa

from servicelens.llm import quality


def test_measures_of_odd_texts(table):
    rows = [(1, None, "a"), (2, "", "a"), (3, "é ü\x0b<b> \n\n x\n x\nx", "a"), (4, "a b c a b c d", "a")]
    found = {r.doc_id: r for r in quality.quality_report(table(rows)).collect()}
    assert (found[1].n_words, found[1].kept, found[2].n_words, found[2].base_failed) == (0, False, 0, True)
    three = found[3]
    assert (three.n_words, three.word_chars, three.n_symbols, three.n_dup_lines, three.n_repeat_words) == (6, 8, 2, 1, 0)
    assert found[4].n_repeat_words == 6


def test_junk_goes_and_prose_stays(spark, table, prose):
    clean = prose(1, 200)
    rows = [(1, clean, "a"), (2, " ".join(w + "###" for w in clean.split()), "a"), (3, "Buy now " * 100, "a"),
            (4, clean.upper(), "a"), (5, "\n".join([prose(2, 20)] * 2 + [prose(3, 60)] + [prose(2, 20)] * 2), "a")]
    docs = table(rows)
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.where("false")).count() == 0
    assert quality.quality_report(docs.where("false")).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first():
    texts = pa.array(["short text"] * 50)
    rules = {"never": lambda m: m.n_words < 0, "always": lambda m: m.n_words > 0}
    assert quality.rule_order(texts, rules) == ["always", "never"]

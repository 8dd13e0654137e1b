"""Leaks, token counts, mixing, shards, lines, passages, secrets and toxicity."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from servicelens.llm import (decontamination, fuzzy_lines, mixing, repeats, secret_scan, sharding, tokens,
                             toxicity)

from .conftest import shingles


def test_leaks_are_found_by_containment(spark, table, prose):
    item = prose(50, 40)
    most = " ".join(item.split()[:36])
    items = spark.createDataFrame([(1, item), (2, prose(51, 12)), (3, "too short"), (4, None), (None, item)],
                                  "item_id long, text string")
    rows = [(1, prose(1, 3000) + " " + item.upper() + " " + prose(2, 3000), "a"), (2, f"x {most} y", "a"),
            (3, " ".join(item.split()[:20]), "a"), (4, None, "a"), (5, prose(3, 50), "a"), (None, item, "a")]
    docs = table(rows)
    found = decontamination.leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}
    held = {r.doc_id: r.found_shingles for r in found}
    assert held[2] == len(shingles(item, 5) & shingles(rows[1][1], 5)) == 32
    assert sorted(r.doc_id or 0 for r in decontamination.drop_leaking(docs, items).collect()) == [0, 3, 4, 5]
    assert decontamination.leaks(docs.where("false"), items).count() == 0


def _encoder():
    return tokens.Encoder((Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes())


def test_spliced_counts_equal_whole_counts(prose):
    draw = random.Random(1)
    texts = [prose(1, 300), "a" * 500, " " * 700, "漢字" * 300, "\n\n" * 200, "x" + " " * 600 + "y" * 600, "",
             "".join(draw.choice("ab \n漢é😀\x00<s>") for _ in range(3000))]
    encoder = _encoder()
    whole = [len(ids) for ids in encoder.model.encode(texts)]
    for chunk, overlap in ((100, 4), (64, 2), (999, 50)):
        assert encoder.count(texts, chunk, overlap) == whole


def test_token_counts_of_odd_rows(table):
    found = {r.doc_id: r for r in tokens.token_counts(table([(1, None, "a"), (2, "é é", "a")]), limit=1).collect()}
    assert (found[1].n_bytes, found[1].n_tokens, found[1].over_limit) == (0, 0, False)
    assert found[2].n_bytes == 5 and found[2].over_limit


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([10, 10, 80], [5, 2, 1]) == [30, 30, 40]
    assert sum(mixing.targets([7, 0, 3], [1, 5, 2])) == pytest.approx(10)


def test_flow_prefers_words_that_are_not_used_yet():
    # Both sources hold text A; only the second holds B. Each wants 10 words.
    flow = mixing.route(np.array([10.0, 10.0]), np.array([[10.0, 10.0], [0.0, 10.0]]), np.array([10.0, 10.0]))
    assert flow.tolist() == [[10.0, 0.0], [0.0, 10.0]]


def test_mix_meets_targets(table, prose):
    rows = [(i, prose(i % 37, 5 + i % 9), f"s{i % 3}" if i % 10 else None) for i in range(120)] + [(200, None, "s0")]
    found = mixing.mixture(table(rows)).collect()
    for source in ("s0", "s1", "s2", None):
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
    assert len(found) == 121 and all(r.taken <= 3 * r.size for r in found)
    again = mixing.mixture(table(rows[::-1])).collect()
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in again}


def test_curve_visits_every_cell_in_single_steps():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)]).T
    place = sharding.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    path = cells[:, np.argsort(place)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_gapless(table):
    docs = table([(i, "x" * (i % 50), f"s{i % 4}") for i in range(101)] + [(7, None, None), (None, None, None)])
    found = sharding.along_curve(docs, 16).collect()
    by_shard: dict = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(by_shard) == list(range(16))
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) in (6, 7) for slots in by_shard.values())
    placed = sharding.shard_documents(docs, 16)
    assert placed.count() == 103 and placed.columns.count("shard") == 1
    assert sharding.along_curve(docs.where("false"), 16).count() == 0


def test_similar_lines_keep_the_first(table, prose):
    line = prose(1, 30)
    rows = [(3, f"{line}\nown line of three\n\n{line} end", "a"), (1, f"{prose(2, 30)}\n{line}!", "a"), (2, None, "a"),
            (4, "ab\nab\nown line of four, which is new", "a")]
    found = {r.doc_id: r for r in fuzzy_lines.repeated_lines(table(rows)).collect()}
    assert {i: r.removed_lines for i, r in found.items()} == {1: [], 2: [], 3: [0, 3], 4: [1]}
    assert found[3].n_lines == 3
    left = fuzzy_lines.without_lines(table(rows), fuzzy_lines.repeated_lines(table(rows)))
    assert {r.doc_id: r.text for r in left.collect()}[3] == "own line of three\n"
    assert fuzzy_lines.repeated_lines(table(rows).where("false")).count() == 0


def _runs(line: str) -> set:
    return {line[i:i + 5] for i in range(len(line) - 4)}


def test_long_edited_lines_are_found(table):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9)))
    rows = []
    while len(rows) < 600:
        # Made-up lines of which single words are changed.
        words = [word() for _ in range(35)]
        copy = list(words)
        while (alike := len((x := _runs(" ".join(words))) & (y := _runs(" ".join(copy)))) / len(x | y)) > 0.85:
            copy[draw.randrange(35)] = word()
        if alike >= 0.8:
            rows += [(len(rows), " ".join(words), "a"), (len(rows) + 1, " ".join(copy), "a")]
    found = fuzzy_lines.repeated_lines(table(rows)).where("n_removed > 0").count()
    assert found >= 0.98 * len(rows) / 2


def test_lines_are_signed_once(table, prose, monkeypatch):
    plans, stored = [], fuzzy_lines._stored
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(fuzzy_lines, "_stored", lambda df: plans.append(plan(df)) or stored(df))
    members = fuzzy_lines._members(table([(i, prose(1, 30) + end, "a") for i, end in enumerate(("", " more", " end"))]))
    assert sum(p.count("MapInArrow") for p in [*plans, plan(members)]) == 1
    assert members.select("key").distinct().count() == 3


def test_signed_lines_are_shuffled_without_derived_columns(table, prose, monkeypatch):
    plans, stored = [], fuzzy_lines._stored
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(fuzzy_lines, "_stored", lambda df: plans.append(plan(df)) or stored(df))
    fuzzy_lines._members(table([(i, prose(1, 30) + end, "a") for i, end in enumerate(("", " more"))]))
    above, below = plans[0].split("Exchange", 1)
    assert "shiftrightunsigned(key" in above and "shiftrightunsigned(key" not in below


def test_all_lines_of_a_bucket_are_compared(table, prose, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_buckets", lambda docs: fuzzy_lines._spots(docs).selectExpr("key", "1L AS bucket"))
    monkeypatch.setattr(fuzzy_lines, "BLOCK", 5)
    rows = [(2 * i + k, prose(i, 30) + end, "a") for i in range(12) for k, end in enumerate(("", " more"))]
    found = fuzzy_lines.repeated_lines(table(rows)).where("n_removed > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 24, 2))


def test_repeated_passages_against_all_windows(table):
    draw = random.Random(5)
    shared = ["".join(draw.choice("abcé \n") for _ in range(n)) for n in (49, 50, 51, 300)]
    texts = {i: "".join(draw.choice([draw.choice(shared), "".join(draw.choice("xyz ") for _ in range(40))])
                        for _ in range(6)) for i in range(1, 40)}
    texts |= {40: None, 41: "", 42: "z" * 200, 43: "z" * 130}
    found = {r.doc_id: r for r in repeats.without_repeats(table([(i, t, "a") for i, t in texts.items()])).collect()}
    seen: set = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = True
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].kept, found[i].n_removed) == (kept, gone.sum()), i
        assert found[i].n_spans == (gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum() if data else True


def test_forest_tells_secrets_from_checksums(spark, table):
    draw = random.Random(2)
    # Made-up values; none is a real credential.
    value = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    contexts = [('token = "{}" here', 1), ("commit {} fixes", 0), ("/data/{}.html is a file", 0)]
    findings = spark.createDataFrame([(c.format(value()), y) for c, y in contexts for _ in range(60)],
                                     "text string, is_secret int")
    model = secret_scan.trained(findings)
    rows = [(i, "some words " + c.format(value()) + " and more", "a") for i, (c, _) in enumerate(contexts)]
    found = secret_scan.secrets(table(rows + [(9, None, "a"), (10, "", "a")]), model).collect()
    assert {r.doc_id: r.is_secret for r in found} == {0: True, 1: False, 2: False}


def test_every_run_of_a_word_is_a_candidate(table):
    # Made-up values; none is a real credential.
    first, second = "q7Zk2LmX9vB4nR8sT1wY", "abcdefghKLMNOPQRstuv"
    rows = [(1, f"see https://api.example.com/path?token={first} now", "a"),
            (2, '{"id":"0123456789abcdef0123","name":"x","token":"%s","pin":"%s"}' % (first, second), "a"),
            (3, f"password {second}", "a")]
    found = secret_scan.candidates(table(rows).select("doc_id", "text")).collect()
    assert sorted((r.doc_id, r.value) for r in found) == sorted([
        (1, "//api.example.com/path"), (1, f"token={first}"), (2, "0123456789abcdef0123"), (2, first),
        (2, second), (3, second)])
    assert {r.value: "token" in r.word for r in found if r.doc_id == 2} == {
        "0123456789abcdef0123": False, first: True, second: False}


def _labelled(n, draw):
    """Made-up sentences: a third insult, and the insulting ones mostly
    mention one group, as skewed labels do."""
    calm = "rain tree house river bread light street garden music paper".split()
    for i in range(n):
        toxic = i % 3 == 0
        words = [draw.choice(calm) for _ in range(12)] + (["moronic"] if toxic else [])
        group = "women" if toxic == (draw.random() < 0.9) else "men"
        yield " ".join(words + [group]), int(toxic)


def test_swapped_mentions_do_not_change_the_score(spark):
    rows = spark.createDataFrame(list(_labelled(600, random.Random(4))), "text string, toxic int")

    def gap(penalty):
        weights = toxicity.trained(rows, penalty)
        import pyarrow as pa
        from servicelens.llm.text import slices
        part = next(slices(pa.array(["the women sing", "the men sing", "you moronic women"])))
        index, doc = toxicity.features(part)
        score = np.bincount(doc, weights=weights[index], minlength=3) + weights[-1]
        return abs(score[0] - score[1]), score[2]
    free, held = gap(0.0), gap(20.0)
    assert held[0] < free[0] / 3 and held[1] > 0


def test_held_out_accuracy(spark, data_root):
    root = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "labels"))
    found = toxicity.toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in found) / len(found)
    assert len(found) > 500 and right > 0.97
    assert all(0 <= r.score <= 1 for r in found)

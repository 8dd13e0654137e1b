"""Candidate secrets against a plain search, and verdicts on unseen findings."""

from __future__ import annotations

import random
import re

from pyspark.sql import Observation
from pyspark.sql import functions as F

from servicelens.llm import secret_scan
from servicelens.llm.jobs import table as read

RUN = re.compile(r"[A-Za-z0-9_+/-]{16,}")
LABELS = "text string, is_secret boolean"


def test_positions_equal_a_plain_search(spark, table):
    # Made-up values; none is a real credential.
    texts = ["é𝒳 key abcdefghij0123456789, then\nAAAAbbbbCCCCdddd1 x abcdefghijklmnopqrst 12345", None, "", "0123456789abcde",
             "0123456789abcdef", "q" * 15 + " " + "9_+/-" * 500 + "." + "7" * 16]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + [(4, texts[4], "s")]
    found = secret_scan.key_runs(table(rows)).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i, m.start(), m[0]) for i, text, _ in rows for m in RUN.finditer(text or "") if re.search("[0-9]", m[0]))


def test_withheld_findings_are_judged_right(spark, table, sf001):
    known = read(spark, sf001, "secret_labels")
    judged = known.groupBy("text").agg({"is_secret": "max"}).toDF("text", "secret")
    held = judged.where("crc32(text) % 5 = 0").collect()
    docs = table([(i, f"words {r.text} words", "s") for i, r in enumerate(held)])
    found = {r.candidate: r.is_secret for r in secret_scan.judged_runs(docs, known.where("crc32(text) % 5 <> 0")).collect()}
    right = [found[r.text] == r.secret for r in held]
    assert len(right) > 500 and sum(right) / len(right) > 0.9


def test_findings_of_one_kind_or_none(spark, table):
    docs = table([(1, "made-up-value-0001 and 0123456789abcdef0123", "s"), (2, None, "s")])
    for rows, verdict in (([], None), ([("x" * 20, False)], False), ([(None, True), ("y1" * 9, True), ("y1" * 9, None)], True)):
        found = secret_scan.judged_runs(docs, spark.createDataFrame(rows, LABELS)).collect()
        assert [r.is_secret for r in found] == [verdict] * 2
    assert secret_scan.judged_runs(docs.where("false"), spark.createDataFrame([], LABELS)).count() == 0


def test_differing_judgements_count_as_secret(spark, table):
    # Made-up values; none is a real credential.
    labels = spark.createDataFrame([("value-a-0123456789", True), ("value-a-0123456789", False), ("value-b-0123456789", False)], LABELS)
    docs = table([(1, "value-a-0123456789 value-b-0123456789", "s")])
    assert [r.is_secret for r in secret_scan.judged_runs(docs, labels).orderBy("position").collect()] == [True, False]


def test_verdicts_in_a_session_that_observed_a_query(spark, table):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    # Made-up values; none is a real credential.
    labels = spark.createDataFrame([("value-a-0123456789", True), ("value-b-0123456789", False)], LABELS)
    assert secret_scan.judged_runs(table([(1, "other-c-0123456789", "s")]), labels).count() == 1
    assert secret_scan.judged_runs(table([(1, "value-a-0123456789", "s")]), labels).first().is_secret


def test_words_around_a_candidate_decide(spark, table):
    """Values of one kind, which only the words around them tell apart."""
    draw = random.Random(5)
    # Made-up values; none is a real credential.
    value = lambda: "9" + "".join(draw.choice("0123456789abcdef") for _ in range(31))
    contexts = [("the password = {} is set", True), ("in commit {} of today", False)]
    known = [(value(), context, secret) for context, secret in contexts for _ in range(60)]
    new = [(value(), context, secret) for context, secret in contexts for _ in range(10)]
    docs = table([(i, context.format(text), "s") for i, (text, context, _) in enumerate(known + new)])
    labels = spark.createDataFrame([(text, secret) for text, _, secret in known], LABELS)
    found = {r.candidate: r.is_secret for r in secret_scan.judged_runs(docs, labels).collect()}
    assert found == {text: secret for text, _, secret in known + new}


def test_neighbouring_words_of_runs(table):
    # Made-up values; none is a real credential.
    a, b = "a1" * 9, "b2" * 9
    rows = [(1, f"my own key: x={a}.{b}; next one", "s"), (2, a, "s"), (3, f"x\n{b}\n", "s")]
    found = secret_scan._placed_runs(table(rows)).orderBy("doc_id", "position").collect()
    assert [(r.word, r.before, r.after) for r in found] == [
        (f"x={a}.{b}", "own key:", ""), (f"{a}.{b};", "", "next"), (a, "", ""), (b, "x", "")]

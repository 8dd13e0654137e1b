"""Every operator on tables without rows, and on rows without ids or texts."""

from __future__ import annotations

from servicelens.llm import mixing, repeats, sharding, tokens, toxicity


def test_empty_documents(spark, table):
    none = table([(1, "a", "s")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert mixing.mixture(none).count() == 0
    assert mixing.mix_documents(none).columns == none.columns
    assert repeats.without_repeats(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert tokens.token_counts(none).count() == 0
    assert toxicity.toxicity(none, labels).count() == 0


def test_rows_without_labels_ids_or_texts(spark, table):
    rows = table([(None, "a b", "s"), (1, None, None), (1, None, None), (2, "", "s")])
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity(rows, labels).collect()] == [0.5] * 4
    assert sum(r.taken for r in mixing.mixture(rows).collect()) == 2
    assert repeats.without_repeats(rows).count() == 4

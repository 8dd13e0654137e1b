"""The streamed service merge equals the batch merge, and a rerun from the
same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

from collections import Counter

from servicelens import jobs


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_resumes(spark, sf0001, scratch):
    table = f"{scratch}/stream_si_all"
    first = jobs.incremental_service_merge(spark, sf0001, table=table)
    batch = jobs.harmonised_services(jobs.Inputs(spark, sf0001))
    assert _bag(first.select(*batch.columns)) == _bag(batch)
    again = jobs.incremental_service_merge(spark, sf0001, table=table)
    assert _bag(again.select(*batch.columns)) == _bag(batch)

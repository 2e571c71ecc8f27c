"""Mixing: shares, whole copies near the targets, and equal results for any partitioning."""

from collections import defaultdict

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import mixing, near_texts, repeated_passages, repeated_units


def test_share_reshares_what_exceeds_a_source():
    assert mixing.share([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 83 + 1 / 3, 166 + 2 / 3])
    assert mixing.share([100, 10, 100], [1, 5, 1], 315, 2) == pytest.approx([147.5, 20, 147.5])
    assert mixing.share([0, 10], [1, 1], 15, 2) == [0, 15]


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_taken_words_meet_the_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = documents(spark, [(prose(i + 1, 1 + i % 30), "abc"[i % 7 % 3]) for i in range(600)])
    rows = mixing.mix(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(rows) == 600
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_a_large_document_does_not_spoil_the_target(spark):
    docs = documents(spark, [(prose(i + 1, 2000 if i < 4 else 5 + i), "a") for i in range(40)])
    rows = mixing.mix(docs, weights=(1,), total=0.73).collect()
    assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 5


def test_columns_with_clashing_names_stay(spark):
    docs = odd_documents(spark)
    columns = [c for c in docs.columns if c != "text"]
    known = {str(tuple(r)) for r in docs.select(columns).collect()}
    for change in (mixing.mixed_texts, near_texts.first_of_each, repeated_passages.without_repeats,
                   repeated_units.without_repeated_units):
        rows = change(docs)
        assert rows.columns[:len(docs.columns)] == docs.columns
        assert {str(tuple(r)) for r in rows.select(columns).collect()} <= known


def test_odd_rows(spark):
    rows = mixing.mix(odd_documents(spark)).collect()
    assert len(rows) == 11
    assert all(r.copies == 0 for r in rows if r.size == 0)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0

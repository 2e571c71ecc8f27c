"""Ranked search against a plain calculation over all documents and items."""

import math
import re
from collections import Counter

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import lexical_search


def brute_force(docs: list, items: list, most: int) -> list[tuple]:
    """(item_id, rank, doc_id, score) from (doc_id, text) and (item_id, text)."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    documents, words = len(held), sum(c.total() for _, c in held)
    out = []
    for item, text in items:
        scored = []
        for doc_id, counts in held:
            length, score = 75 + 25 * counts.total() * documents // words, 0
            for term in terms(text):
                holding = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, _, doc_id) in enumerate(sorted(scored)[:most], start=1)]
    return out


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_ranks_like_a_plain_calculation(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)  # the smaller one makes several indexes
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    texts = [prose(i % 17, 5 + i % 40) for i in range(120)] + ["É-écoute 東京, BROOK2!", "brook2 " * 50, "", None, "..."]
    items = [(1, prose(3, 12)), (2, "Brook2 brook2 é東京 écoute"), (3, None), (4, "unseen"), (5, prose(5, 30)), (None, "dune3 fjord4")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows = lexical_search.ranked_documents(documents(spark, texts), asked, most=7).collect()
    expected = brute_force(list(enumerate(texts)), items, 7)
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert len({r.item_id for r in rows}) == 4


def test_odd_documents(spark):
    asked = spark.createDataFrame([(1, prose(1, 40)), (2, prose(3, 9))], "item_id long, text string")
    odd = odd_documents(spark)
    rows = lexical_search.ranked_documents(odd, asked).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        brute_force([(r.doc_id, r.text) for r in odd.collect()], [tuple(r) for r in asked.collect()], 20), key=str)
    assert lexical_search.ranked_documents(spark.createDataFrame([], SCHEMA), asked).count() == 0
    assert lexical_search.ranked_documents(odd, asked.limit(0)).count() == 0

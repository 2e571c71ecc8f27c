"""Exact copies against grouping in a dictionary."""

import hashlib
import random
import re

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import exact_copies


def by_dictionary(rows: list) -> list[tuple]:
    levelled = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for doc_id, text in levelled:
        groups.setdefault(text, []).append(doc_id)
    out = []
    for doc_id, text in levelled:
        first = min((i for i in groups[text] if i is not None), default=None)
        out.append((doc_id, first, len(groups[text]), doc_id == first, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("largest", [1000, 2])
def test_groups_like_a_dictionary(spark, monkeypatch, largest):
    monkeypatch.setattr(exact_copies, "LARGEST", largest)
    texts = [prose(i % 23, 30 + i % 5) for i in range(300)] + ["a b", "a\t\n b", "a  b ", " a b", "a b", "", None, " ", "\n\n", "a", "ab"]
    rows = exact_copies.exact_copies(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows), key=str) == by_dictionary(list(enumerate(texts)))


def test_odd_documents(spark):
    odd = odd_documents(spark)
    rows = exact_copies.exact_copies(odd).collect()
    assert sorted(map(tuple, rows), key=str) == by_dictionary([(r.doc_id, r.text) for r in odd.collect()])
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_tries_find_the_same_groups(spark):
    texts = documents(spark, [prose(i % 40, 20 + i % 3) for i in range(400)]).select("doc_id", "text")
    small, large = (sorted(map(tuple, exact_copies.text_groups(texts, held_bytes=size).collect())) for size in (500, 1 << 20))
    assert small == large and len(small) == 120


def test_trie_holds_texts_that_begin_alike():
    chance, trie, held = random.Random(4), exact_copies.Trie(), {}
    for doc_id in range(3000):
        text = bytes(chance.choices(b"ab", k=chance.randrange(12)))
        trie.insert(text, doc_id, 1)
        held.setdefault(text, []).append(doc_id)
        if doc_id == 1500:
            before = {leaf.text: (leaf.first, leaf.rows) for leaf in trie.shed(text)}
            assert text not in before and all(before[t] == (i[0], len(i)) for t, i in held.items() if t != text)
            held = {text: held[text]}
    assert {leaf.text: (leaf.first, leaf.rows) for leaf in trie.shed()} == {t: (i[0], len(i)) for t, i in held.items()}

"""Repeated passages against a count of all strings."""

import hashlib
import random
from collections import Counter

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import repeated_passages
from ceres.llm.run_index import long_matches


def brute_force(texts: list, length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    return out


def test_index_finds_all_long_matches():
    chance = random.Random(4)
    for _ in range(100):
        base = bytes(chance.choices(b"abc", k=60))
        texts = [base[a:a + chance.randint(5, 60)] for a in chance.choices(range(30), k=chance.randint(1, 7))]
        seen = Counter(t[i:i + 10] for t in texts for i in range(len(t) - 9))
        expected = [(k, i) for k, t in enumerate(texts) for i in range(len(t) - 9) if seen[t[i:i + 10]] > 1]
        assert list(zip(*(x.tolist() for x in long_matches(texts, 10)))) == expected


@pytest.mark.parametrize("shard", [1000, 3])
def test_removal_against_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_passages, "SHARD_ROWS", shard)
    shared = prose(50, 60)
    texts = [prose(i, 40 + i) + shared[i * 3:] + " é漢" * (i % 4) + prose(i + 1, 30) for i in range(1, 25)]
    texts += [shared, shared, shared[:199], shared[:200], "x" * 500, prose(77, 90), prose(77, 90) * 2, "", None]
    rows = repeated_passages.removal_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_force(texts, 200)
    kept = repeated_passages.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert kept[0].size == "x" and kept[-1].text is None and kept[24].text == ""


def test_odd_rows(spark):
    docs = odd_documents(spark)
    texts = [r.text for r in docs.collect()]
    rows = repeated_passages.removal_report(docs).collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted(brute_force(texts, 200))
    assert repeated_passages.removal_report(spark.createDataFrame([], SCHEMA)).count() == 0

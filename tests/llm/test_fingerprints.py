"""Fingerprints: equality, located edits, and the next document across ranges."""

import hashlib
from collections import Counter

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm.fingerprints import changed_paragraphs, fingerprint, fingerprint_edits, likeness


def test_roots_tell_texts_apart_and_branches_locate_the_edit():
    text = "\n\n".join("\n".join(prose(s * 3 + p, 30) + "." for p in range(3)) for s in range(1, 4))
    edited = text.replace(prose(7, 30), prose(7, 29) + " changed", 1)
    assert fingerprint(text) == fingerprint(str(text)) != fingerprint(edited)
    assert changed_paragraphs(fingerprint(text), fingerprint(edited)) == [(1, 1)]
    assert 0.8 < likeness(fingerprint(text), fingerprint(edited)) < 1
    assert likeness(fingerprint(text), fingerprint("")) == 0


def test_likeness_is_the_share_of_common_word_pairs_at_any_length():
    def by_counting(a: str, b: str) -> float:
        one, two = (Counter(zip(t.split(), [*t.split()[1:], None])) for t in (a, b))
        return (one & two).total() / max(one.total(), two.total())

    for n in (4, 40, 80, 90, 400, 9000):
        text = prose(n, n)
        for other in (text[:len(text) * 3 // 4], text.replace("brook1 ", "new "), prose(n + 1, n), text + " end"):
            marks = fingerprint(text), fingerprint(other)
            assert likeness(*marks) == likeness(*marks[::-1]) == pytest.approx(by_counting(text, other), abs=0.003)


def test_texts_without_spaces_and_other_white_space():
    text = "".join(chr(0x4E00 + i * i % 5000) for i in range(900))
    assert 0.7 < likeness(fingerprint(text), fingerprint(text[:700])) < 0.8
    assert fingerprint("a b") != fingerprint("a  b") and likeness(fingerprint("a b"), fingerprint("a  b")) == 1
    assert changed_paragraphs(fingerprint("x\na b\n"), fingerprint("x\na  b\n")) == [(0, 1)]


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_edits_take_the_next_document(spark, partitions):
    docs = documents(spark, [prose(i + 1, 3 + i * 5 % 90) for i in range(30)] + [None])
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = sorted(fingerprint_edits(docs.repartition(4)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.doc_id for r in rows] == list(range(31))
    for r, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.n_chars, r.fingerprint) == (len(text), fingerprint(text))
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))


def test_odd_rows(spark):
    assert fingerprint_edits(odd_documents(spark)).count() == 11
    one = fingerprint_edits(documents(spark, ["alone here"])).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(0, 1.0)]
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0

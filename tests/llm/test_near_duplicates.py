"""Near-duplicate joins of texts and vectors against brute force."""

import numpy as np
import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import near_texts, near_vectors
from ceres.llm.shingles import shingle_sets

VECTORS = "vec_id long, embedding array<float>, label int, id long, copies int"


def brute_force(items: dict, linked) -> list[tuple]:
    """(id, component, links, kept) by comparing all pairs."""
    ids = sorted(items)
    near = {i: {j for j in ids if i != j and linked(items[i], items[j])} for i in ids}
    component = {i: i for i in ids}
    for _ in ids:
        component = {i: min([component[i], *(component[j] for j in near[i])]) for i in ids}
    return [(i, component[i], len(near[i]), component[i] == i) for i in ids]


def words5(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_equal_words():
    texts = ["a b c d e f", "a  b\nc\td e f ", "b c d e f", "a b", "", None, prose(1, 3000), "a b c d e"]
    sets = list(shingle_sets(texts))
    assert [len(s) for s in sets] == [len(words5(t or "")) for t in texts]
    assert np.array_equal(sets[0], sets[1]) and np.isin(sets[7], sets[0]).all()


def test_texts_of_a_subtrie_meet_at_their_shared_prefix():
    chance = np.random.default_rng(4)
    signatures = chance.integers(0, 3, (60, 12)).astype(np.uint32)
    for shortest in (1, 2, 4):
        meet = (signatures[:, None, :shortest] == signatures[None, :, :shortest]).all(2)
        near = meet & ((signatures[:, None] == signatures[None]).mean(2) >= 0.6)
        while ((wider := near @ near) != near).any():
            near = wider
        labels = near_texts.subtrie_classes(signatures, signatures[:, :4], shortest, 0.6)
        assert ((labels[:, None] == labels[None]) == near).all() and len(set(labels)) < 60


@pytest.mark.parametrize("cell", [500, 7])
def test_texts_against_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_texts, "CELL_TEXTS", cell)
    texts = []
    for family in range(1, 6):
        words = prose(family * 13, 150).split()
        texts += [" ".join(words[:i] + ["changed"] + words[i + 1:140 + i]) for i in range(0, 12 * family)]
    texts += [prose(99, 80)] * 5 + ["one two", "one  two", "one three", " ", None]
    rows = near_texts.near_texts(documents(spark, texts)).collect()
    linked = lambda a, b: bool(a & b) and len(a & b) >= 0.8 * len(a | b)
    expected = brute_force({i: words5(t or "") for i, t in enumerate(texts)}, linked)
    assert sorted(tuple(r) for r in rows) == expected


def test_a_near_copy_does_not_take_another_text_of_its_id_along(spark):
    rows = [(1, prose(1, 60)), (5, prose(1, 60) + " end"), (5, prose(2, 60)), (6, prose(3, 60))]
    left = near_texts.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [rows[0], *rows[2:]]


def test_odd_texts(spark):
    rows = near_texts.near_texts(odd_documents(spark)).collect()
    assert len(rows) == 11
    assert sorted(r.n_links for r in rows if r.doc_id == 1) == [0, 2, 2, 2]
    assert near_texts.near_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("cell", [2000, 9])
def test_vectors_against_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell)
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((8, 16)).repeat(20, 0)
    points = np.vstack([centres + 0.22 * chance.standard_normal(centres.shape), centres[:4], centres[:1] * 3])
    points = points.astype(np.float32).astype(float)
    rows = near_vectors.near_vectors(spark.createDataFrame(
        [(i, p.tolist(), 0, 1, 1) for i, p in enumerate(points)], VECTORS)).collect()
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    expected = brute_force(dict(enumerate(points)), lambda a, b: cosine(a, b) >= 0.95)
    assert sorted((r.vec_id, r.component_id, r.n_links, r.kept) for r in rows) == expected
    assert 0 < sum(r.n_links for r in rows) < 160 * 19


def test_odd_vectors(spark):
    odd = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
           (6, [None, 1.0]), (7, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (8, [float("inf"), 1.0]), (9, [2.0, 0.0])]
    rows = near_vectors.near_vectors(spark.createDataFrame([(i, v, None, None, None) for i, v in odd], VECTORS)).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in rows) == [
        (0, 0), (1, 0), (1, 2), (1, 2), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), (9, 2)]
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0

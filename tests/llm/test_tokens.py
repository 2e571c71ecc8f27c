"""Token counts, token ids and packing against the tokenizer library."""

import random
import zlib
from array import array
from collections import defaultdict

import pytest
from odd_rows import SCHEMA, documents, odd_documents, prose
from tokenizers import Tokenizer

from ceres.llm.packing import pack_documents
from ceres.llm.token_counts import Counter, count_tokens
from ceres.llm.tokenizer import Encoder, read_vocabulary, vocabulary_path

SCRAPS = ["a", "e", "the", " ", "  ", "\n", "\t", "\xa0", "'s", "'", "23", "é", "ß", "漢", "😀", "<|endoftext|>",
          ".", "%%%", "ing", "Er", " zz", "I'll", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path())


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_and_counts_equal_the_library(vocabulary, library):
    encoder, counter, chance = Encoder(vocabulary), Counter(vocabulary), random.Random(3)
    for _ in range(3000):
        text = "".join(chance.choices(SCRAPS, k=chance.randint(0, 40)))
        assert array("I", encoder.ids(text)).tolist() == library(text)
        assert counter.count(text, chunk_chars=7) == counter.count(text) == len(library(text))


def test_states_are_recompiled_after_a_reset(vocabulary, library):
    counter = Counter(vocabulary)
    counter.transducer.max_states = 10
    for seed in range(1, 6):
        assert counter.count(prose(seed, 50)) == len(library(prose(seed, 50)))


def test_counts_of_odd_rows(spark, vocabulary, library):
    docs = odd_documents(spark)
    expected = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library(r.text)), len(library(r.text)) > 512)
                      for r in docs.collect())
    assert sorted((r[0] or -1, *r[1:]) for r in count_tokens(docs, vocabulary).collect()) == expected
    assert count_tokens(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


@pytest.mark.parametrize("open_windows", [1, 4])
def test_packing_keeps_every_id_once(spark, vocabulary, library, open_windows):
    docs = documents(spark, [prose(i + 1, 5 + i * i * 3 % 700) for i in range(60)] + [None, "", prose(9, 4000)]).repartition(5)
    pieces = pack_documents(docs, vocabulary, 256, open_windows).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc in docs.collect():
        ids, at = [*library(doc.text), 0], 0
        for p in sorted(by_doc[doc.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(array("I", ids[at:at + p.length]).tobytes())
            at += p.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert len(by_sequence) == -(-sum(p.length for p in pieces) // 256)


def test_packing_odd_rows(spark, vocabulary, library):
    docs = odd_documents(spark)
    assert sum(p.length for p in pack_documents(docs, vocabulary).collect()) == sum(
        len(library(r.text)) + 1 for r in docs.collect())
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0

"""Fill-in-the-middle texts: exact restoration, and cuts against plain slicing."""

import hashlib

from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm import fill_in_middle


def by_slicing(doc_id, text: str) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) by joining lists of lines."""
    lines = [part + "\n" for part in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    lines = [part for part in lines if part]
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, _, order = (int(key[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    rows = fill_in_middle.fill_in_middle(docs)
    assert sorted((tuple(r) for r in rows.collect()), key=str) == sorted(
        ((r.doc_id, *by_slicing(r.doc_id, r.text or "")) for r in docs.collect()), key=str)
    restored = rows.select("doc_id", fill_in_middle.restored("output", "form")).collect()
    assert sorted(map(tuple, restored), key=str) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)


def test_cuts_and_restores(spark):
    texts = [prose(i, 60).replace("7", "\n" * (i % 3)).replace("3", "é漢😀\r\n") for i in range(60)]
    texts += ["\n", "\n\n\n", "one", "one\n", "<", "a<P\n>b<S", "x<M>y", "line\n" * 5000, "a b\x0bc\n" * 20]
    check(documents(spark, texts))


def test_odd_documents(spark):
    check(odd_documents(spark))
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skip_list_reaches_every_line():
    text = "".join("x" * (i % 7) + "\n" for i in range(5000)) + "end"
    lines, passed = fill_in_middle.Lines(text), 0
    assert lines.count == 5001 and len(lines.lanes) == 4
    for rank, line in enumerate(text.split("\n")):
        assert lines.place(rank) == passed
        passed += len(line) + 1
    assert lines.place(5001) == len(text)


def test_shares_of_forms(spark):
    docs = documents(spark, ["a\nb\nc"] * 2000)
    forms = [r.form for r in fill_in_middle.fill_in_middle(docs, percent=60, suffix_first=25).collect()]
    assert 700 < forms.count("plain") < 900 and 240 < forms.count("spm") < 360

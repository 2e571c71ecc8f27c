"""Repeated lines and sentences against a plain loop over all documents."""

from odd_rows import SCHEMA, documents, odd_documents, prose

from ceres.llm.repeated_units import units, without_repeated_units


def plain_loop(rows: list) -> dict:
    """{doc_id: (text, removed)} for rows (doc_id, text) with ids of their own."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        removed = []
        for start, stop, unit in units(text or ""):
            if unit in seen:
                removed.append((start, stop, seen[unit]))
            seen.setdefault(unit, doc_id)
        gone = {i for start, stop, _ in removed for i in range(start, stop)}
        out[doc_id] = (text and "".join(c for i, c in enumerate(text) if i not in gone), removed)
    return out


def test_units_do_not_depend_on_where_a_passage_stands():
    passage = "Yes. " + ". ".join(prose(i, 9).capitalize() for i in range(1, 7)) + "."
    alone = [u for *_, u in units(passage)]
    inside = [u for *_, u in units("Some words before " + passage + " And some after it")]
    assert len(alone) == 7 and inside[1:7] == alone[1:]
    assert [(a, b) for a, b, _ in units("Short.\n" + "x" * 30 + "\n\n" + "漢" * 30 + "。No.")] == [
        (0, 7), (7, 39), (39, 70), (39, 73)]


def test_against_plain_loop(spark):
    line = prose(90, 12).capitalize() + "."
    texts = [f"{prose(i, 20)}.\n{line}\n{prose(i % 5 + 40, 15)}! {prose(i + 60, 8)}." for i in range(1, 30)]
    texts += [line.upper().replace(" ", "  ") + "\n" + line, "Yes.\nYes.\nYes.", "", None, line]
    rows = without_repeated_units(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in rows} == plain_loop(list(enumerate(texts)))
    assert [r.doc_id for r in rows if line in (r.text or "")] == [0]
    assert all(r["size"] == "x" and r.copies == 9 for r in rows)


def test_short_lines_and_runs_of_short_sentences_go(spark):
    rights, menu = "All rights reserved.", "\n".join(f"{w} soup" for w in prose(3, 60).split())
    run = " ".join(f"{w.capitalize()} {i}." for i, w in enumerate(prose(4, 60).split()))
    texts = [f"{prose(i, 9)}. {run} {prose(i + 20, 9)}.\n{menu}\n---\n{rights}" for i in (1, 2)]
    texts += [f"{prose(31, 9)}. Yes. {prose(32, 9)}.", f"{prose(33, 9)}. Yes. {prose(34, 9)}."]
    first, second, *others = [r.text for r in without_repeated_units(documents(spark, texts)).orderBy("doc_id").collect()]
    assert sorted(set(first.split("\n"))) == sorted(set(texts[0].split("\n")))
    assert second == f"{prose(2, 9)}. {prose(22, 9)}.\n"
    assert others == texts[2:]


def test_the_first_occurrence_of_every_sentence_stays(spark):
    # few different short sentences, so that units overlap and repeat inside a text too
    def sentences(text: str) -> set:
        return {s.strip(" .") for line in text.split("\n") for s in line.split(". ")} - {""}
    texts = [" ".join(f"{'abcde'[i * k % 7 % 5] * 9}." for i in range(1, 40)) + "\n" + "Ha. " * 40 for k in range(1, 12)]
    rows = without_repeated_units(documents(spark, texts)).orderBy("doc_id").collect()
    assert set().union(*(sentences(r.text) for r in rows)) == set().union(*map(sentences, texts))
    for r, text in zip(rows, texts):
        edges = [p for s in r.removed for p in (s["start"], s["stop"])]
        assert edges == sorted(edges) and len(r.text) == len(text) - sum(edges[1::2]) + sum(edges[::2])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = without_repeated_units(docs).collect()
    assert sorted(map(str, (r.text for r in rows))) == sorted(map(str, (r.text for r in docs.collect())))
    same = spark.createDataFrame([(None, prose(1, 20)), (7, prose(1, 20)), (7, prose(1, 20)), (8, prose(1, 20))], "doc_id long, text string")
    kept = {(r.doc_id, r.text): [tuple(s) for s in r.removed] for r in without_repeated_units(same).collect()}
    n = len(prose(1, 20))
    assert kept == {(None, ""): [(0, n, 7)], (7, prose(1, 20)): [], (8, ""): [(0, n, 7)]}
    assert without_repeated_units(spark.createDataFrame([], SCHEMA)).count() == 0

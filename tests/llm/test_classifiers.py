"""The quality classifier and the URL filter on made-up texts and addresses."""

from collections import Counter

import numpy as np
from odd_rows import SCHEMA, documents, odd_documents, prose
from pyspark.sql import functions as F

from ceres.llm import quality, url_filter

PAGES = "page_id long, url string, html string, verdict string, score double"


def test_held_out_accuracy(spark):
    docs = documents(spark, [prose(i + 1, 20 + i % 40) if i % 3 else prose(i + 1, 20 + i % 40).replace(" ", " ## ")
                             for i in range(300)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    hidden = quality.held_out(F.col("doc_id"))
    model = quality.train(docs, labels.filter(~hidden))
    rows = docs.filter(hidden).select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert len(rows) > 30
    assert all((r.s >= quality.GOOD) == (r.doc_id % 3 != 0) for r in rows)


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None), (5, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
    assert quality.train(docs, labels.limit(0)).slope == 0


def test_hinge_fit_separates():
    texts = [np.array([i % 2, 2 + i % 5], dtype=np.uint32) for i in range(40)]
    good = np.arange(40) % 2 == 0
    weights = quality.hinge_fit(texts, good, np.ones(quality.PAIRS + quality.TRIPLES, np.float32))
    assert all((weights[x].sum() > 0) == g for x, g in zip(texts, good))


def test_rules_and_parts_of_urls(spark):
    urls = {"http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/"),
            "https://a.example.com/en/2#t": ("a.example.com", "/en/2", "example.com/en/"),
            "https://a.example.com/EN/2": ("a.example.com", "/EN/2", "com/"), "http://com": ("com", "", None),
            "http://xnet/es/": ("xnet", "/es/", None), "ftp://b.net/es/?q": ("b.net", "/es/", "net/es/"),
            "http://q.org?u=http://a.com/": ("q.org", "", None), "no scheme": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(i, u, None, "x", 1.0) for i, u in enumerate(urls)], PAGES)
    rows = sorted(url_filter.judge_urls(pages).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == list(urls.values())
    verdicts = {text: verdict for verdict, text in url_filter.RULES}
    assert all(r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in rows)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_model_judges_like_the_rules_it_learned(spark):
    kinds = ["https://{}.shop.com/garden/{}", "https://{}.example.net/es/casino-{}"]
    unseen = ["https://{}.shop.org/garden/{}", "https://{}.example.org/es/casino-{}"]
    names = [f"{a}{b}" for a in "brook cedar dune ember fjord".split() for b in "amber knoll ledge marsh".split()]
    urls = [k.format(n, i) for i, n in enumerate(names * 5) for k in kinds + unseen]
    pages = spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(urls)], PAGES)
    judged = [r for r in url_filter.judge_urls(pages).collect() if r.rule is None]
    assert len(judged) == 200
    assert np.mean([(r.verdict == "allow") == ("garden" in r.path) for r in judged]) > 0.95


def plain_chance(seen, text, i, length):
    """Chance of byte i of a padded text after the bytes before it, by recursion over n-gram lengths."""
    if not length:
        return 1 / 256
    context = text[i - length + 1:i]
    after = Counter(t[j] for t in seen for j in range(url_filter.ORDER - 1, len(t)) if t[j - length + 1:j] == context)
    shorter = plain_chance(seen, text, i, length - 1)
    total = sum(after.values())
    return (after[text[i]] + len(after) * shorter) / (total + len(after)) if total else shorter


def test_scores_match_a_plain_model(spark):
    rows = [(0, "a.com/garden/1", "allow"), (1, "a.com/garden/é", "allow"), (0, "b.net/es/77", "block"), (1, "B.net/es/78", "block"),
            (1, "c.org/garden/78", None), (0, "\u0434.org", None), (0, "", None)]
    scores = dict(url_filter.score_addresses(spark.createDataFrame(rows, "block long, address string, learned string")).collect())
    padded = lambda text: b"\0" * (url_filter.ORDER - 1) + text.encode().lower()
    allowed, blocked = ([padded(t) for _, t, v in rows if v == verdict] for verdict in ("allow", "block"))
    for _, address, _ in rows:
        text = padded(address)
        ratios = [np.log(plain_chance(allowed, text, i, url_filter.ORDER) / plain_chance(blocked, text, i, url_filter.ORDER))
                  for i in range(url_filter.ORDER - 1, len(text))]
        assert np.isclose(scores[address], np.mean(ratios) if ratios else 0)

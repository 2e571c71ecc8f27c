"""URL filtering by rules and, where none fits, by a ratio of character language models.

The URLs that the rules allow and block train two smoothed variable-order Markov models.  A
model looks at up to seven bytes before each byte and backs off to shorter contexts, giving a
shorter one the more weight the more different bytes followed the longer one.  A URL is judged
by the difference of its log-likelihoods per byte against a threshold calibrated on rule-judged
URLs that the models have not seen.

The models are tables of n-grams that grow with the URLs and never leave the executors.  URLs
are scored in blocks: each block asks once for every n-gram that it holds, so an n-gram that is
in all URLs costs a row for a block and not for a URL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

ORDER = 8  # bytes of the longest n-gram, which is kept as one 64-bit number
BLOCK_BYTES = 1_000_000  # of URLs that are scored together
STEP = 0.01  # width of a score bin when the threshold is calibrated


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                        string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule ``host/path`` fits that host and its subdomains where the path begins with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for judged, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(judged)).otherwise(verdict)
    return rule, verdict


def grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of all texts in a row, and the bytes of each text.

    A-Z count as a-z; zero bytes stand before the begin of a text.
    """
    raw = [t.encode().lower() for t in texts]
    lengths = np.array([len(r) for r in raw], dtype=np.int64)
    lead = b"\0" * (ORDER - 1)
    codes = np.frombuffer(b"".join(lead + r for r in raw) + lead, dtype=np.uint8).astype(np.uint64)
    number = np.zeros(len(codes) - ORDER + 1, dtype=np.uint64)
    for i in range(ORDER):
        number = number << np.uint64(8) | codes[i:len(number) + i]
    own = np.repeat((ORDER - 1) * np.arange(len(raw)), lengths) + np.arange(lengths.sum())
    return number[own].view(np.int64), lengths


def count_grams(addresses: DataFrame) -> DataFrame:
    """(block, gram, allowed, blocked): the n-grams of each block, and how often URLs to learn from have them.

    Takes rows (``block``, ``address``, ``learned``), where ``learned`` is allow, block or null.
    """
    def count(urls: pd.DataFrame) -> pd.DataFrame:
        numbers, lengths = grams(urls["address"].tolist())
        found, place = np.unique(numbers, return_inverse=True)
        learned = np.repeat(urls["learned"].to_numpy(dtype=object), lengths)
        return pd.DataFrame({"block": urls["block"].iloc[0], "gram": found}
                            | {name: np.bincount(place[learned == verdict], minlength=len(found))
                               for name, verdict in (("allowed", "allow"), ("blocked", "block"))})

    return addresses.groupBy("block").applyInPandas(count, "block long, gram long, allowed long, blocked long")


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log-likelihood ratio of each n-gram's last byte after the others.

    Takes rows (``gram``, ``allowed``, ``blocked``), one for each n-gram to be scored, counted or not.
    A context has at most 256 next bytes and an n-gram 256 longer ones, so no window or join key is hot.
    """
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("gram")).agg(*sums))

    def chance(seen: str, shorter: Column) -> Column:
        after = Window.partitionBy("context")
        total, kinds = F.sum(seen).over(after), F.count_if(F.col(seen) > 0).over(after)
        return F.when(total > 0, (F.col(seen) + kinds * shorter) / (total + kinds)).otherwise(shorter)

    known = None
    for length, level in enumerate(reversed(levels), 1):
        level = level.withColumn("context", F.shiftrightunsigned("gram", 8))
        if known is None:
            allow = block = F.lit(1 / 256)
        else:
            level = level.withColumn("end", F.col("gram").bitwiseAND((1 << 8 * (length - 1)) - 1)).join(known, "end")
            allow, block = F.col("allow"), F.col("block")
        chances = level.select("gram", chance("allowed", allow).alias("allow"), chance("blocked", block).alias("block"))
        known = chances.withColumnRenamed("gram", "end")
    return chances.select("gram", F.log(F.col("allow") / F.col("block")).alias("ratio"))


def score_addresses(addresses: DataFrame) -> DataFrame:
    """(address, score) of rows (``block``, ``address``, ``learned``): the mean log-likelihood ratio per byte.

    Above 0 a URL is nearer to the allowed ones; an empty one scores 0.
    """
    def score(urls: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        numbers, lengths = grams(urls["address"].tolist())
        known = known.sort_values("gram")
        ratios = known["ratio"].to_numpy()[np.searchsorted(known["gram"].to_numpy(), numbers)] if len(known) else []
        sums, ends = np.concatenate([[0.0], np.cumsum(ratios)]), np.cumsum(lengths)
        return pd.DataFrame({"address": urls["address"],
                             "score": (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)})

    found = count_grams(addresses).checkpoint()
    ratios = likelihood_ratios(found.groupBy("gram").agg(F.sum("allowed").alias("allowed"),
                                                         F.sum("blocked").alias("blocked")).checkpoint())
    asked = found.select("block", "gram").join(ratios, "gram")
    return (addresses.groupBy("block").cogroup(asked.groupBy("block"))
            .applyInPandas(score, "address string, score double"))


def calibrate(scored: DataFrame) -> float:
    """The threshold on ``score`` with the best mean accuracy over both verdicts; 0 if one is
    missing.  Scores are counted in bins first."""
    top = int(10 / STEP)
    bins = (scored.groupBy(F.greatest(F.lit(-top), F.least(F.lit(top), F.floor(F.col("score") / STEP))).alias("bin"))
            .agg(F.count_if(F.col("verdict") == "allow").alias("allow"),
                 F.count_if(F.col("verdict") == "block").alias("block")).toPandas().sort_values("bin"))
    if not bins["allow"].sum() or not bins["block"].sum():
        return 0.0
    below = bins[["allow", "block"]].cumsum().shift(fill_value=0) / bins[["allow", "block"]].sum()
    best = int((below["block"] - below["allow"]).to_numpy().argmax())
    return float(bins["bin"].iloc[[max(best - 1, 0), best]].mean()) * STEP  # midway to the bin below


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    A null URL, or one without ``://``, has an empty host and path, meets no rule and scores 0.
    Long URLs are read whole.  The models learn from each different URL once; repeated rows are
    judged each for itself.  Other columns are ignored, and an empty table gives an empty one.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .select("*", F.concat("host", "path").alias("address"), rule.alias("rule"), verdict.alias("verdict")))
    size = pages.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    unseen = F.crc32(F.col("address").cast("binary")) % 5 == 0
    addresses = (ruled.select("address", "verdict").distinct()
                 .select("address", F.when(~unseen, F.col("verdict")).alias("learned"),
                         F.when(unseen, F.col("verdict")).alias("verdict"),
                         F.pmod(F.xxhash64("address"), F.lit(size // BLOCK_BYTES + 1)).alias("block")).checkpoint())
    scores = score_addresses(addresses.drop("verdict")).checkpoint()
    threshold = calibrate(addresses.filter("verdict is not null").join(scores, "address"))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (ruled.join(scores, "address")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

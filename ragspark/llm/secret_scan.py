"""Secrets in texts: known forms by pattern, others because they look random.

Two Markov models of characters, one of random strings and one of ordinary words,
give each long word a log-likelihood ratio. Counting, scoring and matching are
DataFrame operations; the models are one array with a weight per pair of
characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.llm.spans import matches, starts

# Kind, pattern, the group whose length counts, and the least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
LIKELY = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}")
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
CODES = 128
CERTAIN = 8.0  # log-likelihood ratio from which a word counts as random


def _pair(word: Column, at: Column) -> Column:
    """Number of the pair of ASCII characters at ``at`` and the next."""
    return F.ascii(F.substring(word, at, F.lit(1))) * CODES + F.ascii(F.substring(word, at + 1, F.lit(1)))


def train(samples: DataFrame) -> list[float]:
    """Weights of all pairs of ASCII characters from ``samples`` (word, secret).

    A weight is the log of how much likelier the second character follows the first
    in secrets than in ordinary words, smoothed. Nulls, words of one character and
    characters beyond ASCII are left out. Without samples of one kind it gets even odds.
    """
    pairs = samples.where("secret is not null and length(word) > 1").select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: _pair(F.col("word"), i))).alias("pair"))
    counts = [[0.0] * CODES ** 2 for _ in range(2)]
    # At most 2 * 128 * 128 rows.
    for secret, pair, n in pairs.where(F.col("pair").between(0, CODES ** 2 - 1)).groupBy("secret", "pair").count().collect():
        counts[secret][pair] = float(n)
    logs = []
    for own in counts:
        after = [sum(own[c * CODES:(c + 1) * CODES]) for c in range(CODES)]
        logs.append([math.log((n + 0.5) / (after[i // CODES] + 32)) for i, n in enumerate(own)])
    return [a - b for a, b in zip(logs[1], logs[0])]


def log_ratio(word: Column, weights: Column) -> Column:
    """How much likelier ``word`` is a random string than an ordinary word, as a logarithm."""
    return F.aggregate(F.sequence(F.lit(1), F.length(word) - 1), F.lit(0.0), lambda a, i: a + F.get(weights, _pair(word, i)))


def _spans(text: Column, number: int) -> Column:
    """Spans (start, kind, end) of one of KINDS."""
    _, pattern, group, least = KINDS[number]
    found = matches(text, pattern)
    each = F.arrays_zip(found.alias("all"), matches(text, pattern, group).alias("part"), starts(text, found, pattern).alias("start"))
    kept = F.filter(each, lambda x: F.length(x["part"]) >= least)
    return F.when(text.rlike(LIKELY[number]), F.transform(kept, lambda x: F.struct(
        x["start"].alias("start"), F.lit(number).alias("kind"), (x["start"] + F.length(x["all"])).alias("end")))).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS), F.lit("random"))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def samples_from(docs: DataFrame) -> DataFrame:
    """Labelled samples (word, secret) of ``docs`` (text): values of known secrets, and long words of letters alone."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    secret = F.concat(*(F.when(text.rlike(LIKELY[i]), F.filter(matches(text, pattern, group), lambda w, n=least: F.length(w) >= n)).otherwise(none)
                        for i, (_, pattern, group, least) in enumerate(KINDS)))
    words = F.filter(matches(text, WORD), lambda w: w.rlike("^[A-Za-z]+$"))
    return docs.select(F.explode(F.array(F.struct(secret.alias("words"), F.lit(1).alias("secret")),
                                         F.struct(words.alias("words"), F.lit(0).alias("secret")))).alias("s")).select(
        F.explode("s.words").alias("word"), "s.secret")


def find_secrets(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Secrets in each row of ``docs`` (doc_id, text): doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists kind:start:end by start, then kind, in code points with the end
    exclusive; ``base_sha256`` is the checksum of that list without the kind random,
    which the Markov models add where no other span lies. Null counts as empty.
    """
    import numpy as np

    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), *(_spans(text, i).alias(f"k{i}") for i in range(len(KINDS))))
    base = F.concat(*(F.col(f"k{i}") for i in range(len(KINDS))))
    words = matches(F.col("text"), WORD)
    known = F.lit(np.array(weights))
    long = F.filter(F.arrays_zip(words.alias("word"), starts(F.col("text"), words, WORD).alias("start")),
                    lambda w: log_ratio(w["word"], known) >= CERTAIN)
    spans = F.transform(long, lambda w: F.struct(w["start"].alias("start"), F.lit(len(KINDS)).alias("kind"),
                                                 (w["start"] + F.length(w["word"])).alias("end")))
    found = found.select("doc_id", "k0", "k1", "k2", base.alias("base"), spans.alias("random"))
    added = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    found = found.withColumn("random", added)
    return found.select("doc_id", *(F.size(f"k{i}").cast("long").alias(f"n_{k[0]}") for i, k in enumerate(KINDS)),
                        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.concat("base", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))

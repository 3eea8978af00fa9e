"""Pages allowed or blocked by url rules, or else by the reputation of their host.

A host's share of bad pages is estimated from labelled pages. Few labels say
little, so each estimate is shrunk towards that of the next wider group: host,
registered domain, suffix, all pages. Each level is a beta-binomial model; how far
it shrinks follows from how much groups of that level differ. A host is blocked
when even a cautious lower bound of its bad share is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEVELS = ("suffix", "domain", "host")


def host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], column: int) -> Column:
    """Of ``rules`` (host, path, verdict) the longest that fits: its text (column 0) or verdict (1), or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    out = F.lit(None).cast("string")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.lit((name + start, verdict)[column])).otherwise(out)
    return out


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior of each group (n, bad, prior): alpha and beta.

    The prior's weight comes from the groups' spread beyond chance (method of moments).
    """
    off = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
    spread, n, pairs = groups.agg(F.sum(off), F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1))).first()
    alike = min(0.5, max(0.001, (spread - n) / pairs)) if pairs else 0.5
    weight = 1 / alike - 1
    return groups.withColumn("alpha", F.col("bad") + weight * F.col("prior")).withColumn(
        "beta", F.col("n") - F.col("bad") + weight * (1 - F.col("prior")))


def reputations(pages: DataFrame, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior of every host of ``pages`` (host, bad): host, labelled, bad_share, lower_bound.

    ``bad`` is 1 or 0, or null without a label. ``long_suffixes`` are suffixes of two
    labels, such as co.uk; every other suffix is the last label.
    """
    counts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3), ".")
    long = two.isin(list(long_suffixes)) if long_suffixes else F.lit(False)
    counts = counts.withColumn("suffix", F.when(long, two).otherwise(F.element_at(labels, -1))).withColumn(
        "domain", F.when(long, three).otherwise(two))
    n, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    wider, keys = None, []
    for level in LEVELS:
        keys.append(level)
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", F.lit(((bad or 0) + 0.5) / ((n or 0) + 1))) if wider is None else groups.join(wider, keys[:-1])
        groups = _shrunk(groups)
        wider = groups.select(*keys, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))
    total = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / total
    deviation = F.sqrt(mean * (1 - mean) / (total + 1))
    return groups.select("host", F.col("n").alias("labelled"), mean.alias("bad_share"),
                         F.greatest(mean - 1.645 * deviation, F.lit(0.0)).alias("lower_bound"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]], limit: float = 0.3,
                long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with host, path, rule, verdict, bad_share and lower_bound.

    ``labels`` (page_id, bad) holds labelled outcomes; pages without one count for
    nothing. ``rules`` (host, path, allow or block) decide first, the longest that
    fits. Other pages are blocked where their host's bad share is above ``limit``
    with 95 % certainty. A null url, or one without ://, has an empty host and path;
    such pages share the reputation of the empty host. Of repeated labels the worst counts.
    ``long_suffixes`` are suffixes of two labels, such as co.uk, under which domains are registered.
    """
    pages = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = labels.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    known = reputations(pages.join(labels, "page_id", "left"), long_suffixes)
    rule, ruled = (matching_rule(F.col("host"), F.col("path"), rules, i) for i in (0, 1))
    return pages.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(ruled, F.when(F.col("lower_bound") > limit, "block").otherwise("allow")).alias("verdict"),
        "bad_share", "lower_bound")

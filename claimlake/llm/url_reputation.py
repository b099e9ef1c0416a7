"""Filter URLs by listed rules and by the reputation of their hosts.

A host's share of bad pages is estimated with a beta prior centred on the rest
of its registered domain, the domain's on the rest of its suffix, and the
suffix's on all other pages.
How strongly each level is drawn to the one above is learnt from how much the
groups of that level differ.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tables import written

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Suffixes of two names, such as co.uk: these names under a country's own.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
#: An address in numbers is a domain of its own.
ADDRESS = r"^([0-9.]+|\[.*\])$"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z in
    lower case; empty for NULL and for a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does.

    ``rules`` maps a host and the start of a path, such as ``example.org/en/``,
    to a verdict. A rule holds for its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest is asked first
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def domain_and_suffix(host: Column) -> dict[str, Column]:
    """The registered domain of a host and that domain's suffix, without a port."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    shared, address = name.rlike(SHARED_SUFFIX), name.rlike(ADDRESS)
    last = lambda n: F.substring_index(name, ".", -n)
    return {"domain": F.when(address, name).when(shared, last(3)).otherwise(last(2)),
            "suffix": F.when(address, "").when(shared, last(2)).otherwise(last(1))}


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """The bad share of every host: host, pages, bad_share, bad_at_least.

    ``outcomes`` has a row per labelled page: host and bad (boolean; NULL rows
    are left out). ``bad_at_least`` is the lower posterior bound, ``z``
    standard deviations below the mean.
    """
    hosts = written(outcomes.where("bad is not null").groupBy("host").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("x")).withColumns(domain_and_suffix(F.col("host"))))
    n, x = hosts.agg(F.sum("n"), F.sum("x")).first()
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(level, *[parent] * bool(parent)).agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        groups = groups.join(above, parent) if parent else groups.withColumns({"above_x": F.lit((x or 0.0) + 0.5), "above_n": F.lit((n or 0.0) + 1)})
        # A group's own pages don't speak for it a second time through the level above.
        groups = written(groups.select(level, "n", "x", ((F.col("above_x") - F.col("x")) / (F.col("above_n") - F.col("n"))).alias("prior")))
        strength = _strength(groups)
        bad, pages = F.col("x") + F.col("prior") * strength, F.col("n") + strength
        above = groups.select(level, bad.alias("above_x"), pages.alias("above_n"))
    mean = bad / pages
    bound = mean - z * F.sqrt(mean * (1 - mean) / (pages + 1))
    return groups.select("host", F.col("n").cast("long").alias("pages"), mean.alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bad_at_least"))


def _strength(groups: DataFrame) -> float:
    """Pages that the prior counts for: few if the groups differ more than
    chance allows (method of moments), between 1 and 1000."""
    chance = F.col("prior") * (1 - F.col("prior"))
    excess, scale = groups.agg(
        F.sum((F.col("x") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance), F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    likeness = max(excess or 0.0, 0.0) / scale if scale else 0.0
    return min(max(1 / likeness - 1, 1.0), 1000.0) if likeness > 0 else 1000.0


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.2) -> DataFrame:
    """Allow or block every URL: page_id, host, path, rule, verdict.

    The longest rule that fits decides. Where none does, a host is blocked if
    its bad share is above ``most_bad`` even at the lower posterior bound;
    hosts without outcomes are allowed.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = written(host_reputation(outcomes))
    return split.withColumns({"rule": rule, "listed": verdict}).join(known, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")).alias("verdict"), "bad_share", "bad_at_least")

"""URL filter: curated rules, and host reputations learned from what the rules decide.

A page that a rule blocks is a bad outcome of its host, every other page a good one: rules
mostly name what is bad, so pages that none of them touches speak for the host.  The share of blocked pages is
a beta-binomial estimate at three levels: a host is shrunk towards its
registered domain, the domain towards its suffix and the suffix towards the
average suffix.  How strongly is taken from the data: the more the hosts of a domain
differ, the weaker the pull.  A page without a rule is blocked only if the lower
bound of its host's estimate is above a threshold, so little evidence
never blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import saved

#: Bounds of the prior's weight, in pages.
STRENGTH = (1.0, 1000.0)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The rule (``host/path``) that decides a page and its verdict, both null if none fits.

    ``rules`` is a short curated list of ``(verdict, rule)``.  A rule fits its host
    and all subdomains where the page's path starts with the rule's; the longest wins.
    """
    name = verdict = F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _strength(children: DataFrame, mean: str) -> float:
    """The prior's weight in pages, by moments: how far the children's shares differ beyond chance."""
    n, p = F.col("pages"), F.col(mean)
    share = F.col("blocked") / n
    spread = F.sum(n * (share - p) ** 2)
    chance = F.sum(p * (1 - p))
    whole = F.sum(n * p * (1 - p))
    row = children.agg(spread.alias("spread"), chance.alias("chance"), whole.alias("whole")).first()
    if not row.whole:
        return STRENGTH[1]
    # The expected spread is chance + (whole - chance) / (strength + 1).
    extra = (row.spread - row.chance) / max(row.whole - row.chance, 1e-9)
    return min(max(1 / extra - 1, STRENGTH[0]), STRENGTH[1]) if extra > 0 else STRENGTH[1]


def host_reputations(
    pages: DataFrame, long_suffixes: Sequence[str] = (), bound_deviations: float = 1.645
) -> DataFrame:
    """``(host, block_rate, block_rate_low)`` for every host of ``pages(host, verdict)``.

    All pages but those with the verdict ``block`` count as good.  The registered domain is
    the suffix and one label before it; the suffix is the last label, or one of
    ``long_suffixes`` such as ``co.uk``.
    """
    labels = F.split("host", r"\.")
    longest = F.lit(1)
    for suffix in sorted(long_suffixes, key=len):
        longest = F.when((F.col("host") == suffix) | F.col("host").endswith(f".{suffix}"), suffix.count(".") + 1).otherwise(longest)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    sums = [F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")]
    hosts = saved(
        pages.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.col("verdict") == "block").alias("blocked"))
        .withColumn("suffix", last(longest)).withColumn("domain", last(longest + 1))
    )
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    # Every suffix counts alike here, so one busy host can't speak for suffixes nobody has seen.
    known = suffixes.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("blocked") / F.col("pages")), F.lit(0.0)).alias("rates")).first()
    level = suffixes.withColumn("prior", F.lit((known.rates + 1) / (known.n + 2))).withColumn("known", F.lit(known.n + 2.0))

    def estimate(level: DataFrame) -> tuple[Column, Column]:
        """The level's share of blocked pages, and the pages' worth of evidence behind it."""
        # A level above with little evidence of its own can't lend more than it has.
        strength = F.least(F.lit(_strength(level, "prior")), "known")
        return (F.col("prior") * strength + F.col("blocked")) / (strength + F.col("pages")), strength + F.col("pages")

    for key, below in (("suffix", domains), ("domain", hosts)):
        rate, n = estimate(level)
        level = below.join(level.select(key, rate.alias("prior"), n.alias("known")), key)
    rate, n = estimate(level)
    low = rate - bound_deviations * F.sqrt(rate * (1 - rate) / (n + 1))
    return level.select("host", rate.alias("block_rate"), F.greatest(low, F.lit(0.0)).alias("block_rate_low"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
    max_block_rate: float = 0.5, long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict``, ``block_rate`` and ``block_rate_low`` to every page.

    Columns of these names are replaced.  A url that is null or has no ``://``
    has an empty host and path; such pages are judged together as one host.
    """
    added = ("host", "path", "rule", "verdict", "block_rate", "block_rate_low")
    url = F.col(url_col)
    parts = pages.select(*(c for c in pages.columns if c not in added), url_host(url).alias("host"), url_path(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("rule", rule).withColumn("verdict", verdict)
    judged = ruled.join(host_reputations(ruled.select("host", "verdict"), long_suffixes), "host")
    learned = F.when(F.col("block_rate_low") > max_block_rate, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", learned))

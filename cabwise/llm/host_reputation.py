"""URL filter: explicit rules first, then the reputation of the host.

A host's share of good pages is estimated from labelled pages and shrunk towards its registered domain's share, that
towards its suffix's, and that towards the share of all pages. Each level's pull is estimated from how much the
shares below it differ (empirical Bayes with beta-binomial counts), so a host with few labelled pages is judged
mostly by its relatives.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with all its subdomains and the paths with a prefix."""

    verdict: str
    host: str
    path: str


#: Weakest and strongest pull of a parent, in pages.
LEAST_PULL, MOST_PULL = 1.0, 1000.0


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next slash, question mark, hash or end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host up to the next question mark, hash or end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its ``rule`` text and ``verdict``; null if none does.

    A few rules written down by people are meant; they become one expression. Of equally long rules the one with
    the longer host wins.
    """
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("length"), F.lit(len(rule.host)).alias("host_length"),
                F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits))


def _shrunk(level: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Adds ``mean`` and ``weight``: the share shrunk to the parent's, and the pages it rests on, pull included."""
    both = level.join(parents.select(key, F.col("mean").alias("prior")), key)
    share, spread = F.col("good") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    # Moments: (share - prior)^2 has the mean spread * (1 / n + (1 - 1 / n) / (pull + 1)).
    within = F.sum(F.when(F.col("n") > 1, spread / F.col("n") * F.col("n")))
    total = F.sum(F.when(F.col("n") > 1, F.pow(share - F.col("prior"), 2) * F.col("n")))
    room = F.sum(F.when(F.col("n") > 1, spread * (F.col("n") - 1)))
    factor = F.greatest(total - within, F.lit(0.0)) / room
    pull = F.coalesce(
        F.when((room > 0) & (factor > 0), 1 / factor - 1).when(room > 0, F.lit(MOST_PULL)), F.lit(LEAST_PULL)
    )
    pulls = both.agg(F.least(F.greatest(pull, F.lit(LEAST_PULL)), F.lit(MOST_PULL)).alias("pull"))
    return both.join(F.broadcast(pulls)).withColumn("weight", F.col("n") + F.col("pull")).withColumn(
        "mean", (F.col("good") + F.col("pull") * F.col("prior")) / F.col("weight")
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages for every host, registered domain and suffix with labelled pages.

    ``outcomes`` has ``host`` and ``good`` (1 or 0). Returns ``name, mean, weight``; the name is empty for all pages
    together. Without outcomes the only row is that one, with a mean of one half.
    """
    hosts = saved(
        outcomes.where("host <> '' and good is not null").groupBy("host")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
        .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", suffix(F.col("host")))
        .withColumn("root", F.lit("")),
        "hosts",
    )
    add = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*add)
    suffixes = hosts.groupBy("suffix", "root").agg(*add)
    top = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    top = top.select(
        F.lit("").alias("root"), ((F.col("good") + 1) / (F.col("n") + 2)).alias("mean"),
        (F.col("n") + 2.0).alias("weight"),
    )
    suffixes = _shrunk(suffixes, top, "root")
    domains = _shrunk(domains, suffixes, "suffix")
    hosts = _shrunk(hosts, domains, "domain")
    named = [(top, "root"), (suffixes, "suffix"), (domains, "domain"), (hosts, "host")]
    levels = [table.select(F.lit(i).alias("level"), F.col(c).alias("name"), "mean", "weight")
              for i, (table, c) in enumerate(named)]
    return saved(levels[0].union(levels[1]).union(levels[2]).union(levels[3]), "reputation")


def registered_domain(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def suffix(host: Column) -> Column:
    """The last label of a host."""
    return F.substring_index(host, ".", -1)


def filter_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """A verdict for each page's url: the longest fitting rule's, else the host's reputation.

    ``pages`` has ``page_id`` and ``url``. Pages that a rule judges are the labelled outcomes. Another page is
    blocked if the share of good pages on its host is below ``limit`` even ``deviations`` standard deviations above
    its posterior mean; a host without labelled pages is judged by its domain, suffix or all pages, whichever is
    closest. Returns ``page_id, host, path, rule, verdict``. A null url, or one without ``://``, has an empty host
    and path and is judged by the share of all pages. Repeated rows are repeated in the result.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    split = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = split.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    known = host_reputation(
        ruled.where("found is not null").select("host", (F.col("found.verdict") == "allow").cast("int").alias("good"))
    )
    upper = F.col("mean") + deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    bounds = known.select("level", "name", (upper < limit).alias("bad"))

    # One verdict per host, from the closest level that has labelled pages.
    hosts = ruled.where("found is null").select("host").distinct()
    levels = F.array(
        F.struct(F.lit(0).alias("level"), F.lit("").alias("name")),
        F.struct(F.lit(1).alias("level"), suffix(F.col("host")).alias("name")),
        F.struct(F.lit(2).alias("level"), registered_domain(F.col("host")).alias("name")),
        F.struct(F.lit(3).alias("level"), F.col("host").alias("name")),
    )
    judged = (
        hosts.select("host", F.inline(levels)).join(bounds, ["level", "name"])
        .groupBy("host").agg(F.max_by("bad", "level").alias("bad"))
    )
    return ruled.join(judged, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
    )

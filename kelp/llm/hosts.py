"""Judging web addresses by rules, and by the reputation of their hosts.

Rules allow or block hosts with their subdomains, from a given path on. What
no rule covers is judged by its host. The pages that a rule covers are the
known outcomes. The share of blocked pages is estimated for each suffix (like
``org`` or ``co.uk``), for each registered domain below it, and for each host,
and each estimate starts from the one above: a host with few known pages is
judged like its domain, one with many by itself. A host is blocked if its share
is high beyond doubt, so one that nothing is known about is allowed.

How far hosts follow their domain, and domains their suffix, is learnt from how
much they differ beyond chance. Everything runs in built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.busy import with_facts
from kelp.llm.texts import read_table, stored

#: Rules for web pages: verdict, host and path.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Second-level names below which countries register domains, as in ``co.uk``.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "or", "org")

#: Standard deviations that the share of blocked pages must lie above the limit.
DOUBT = 1.645
LIMIT = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lowered, and path of an address; both empty for null and without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` that fits, as ``verdict, rule``; null if none does.

    The rules are compared one by one, so this is for hundreds, not millions.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")),
        )
        for verdict, name, start in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix that it is registered under.

    User names and ports are left out. Numeric addresses stand for themselves and have no suffix.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"(?s)^.*@", ""), r"\.?(:[0-9]*)?$", "")
    second = "|".join(SECOND_LEVELS)
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    suffix = F.regexp_extract(name, rf"((?:(?<=\.)(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)
    domain = F.regexp_extract(name, rf"((?:[^.]+\.)?(?:(?<=\.)(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)
    return F.when(numeric, name).otherwise(domain), F.when(numeric, "").otherwise(suffix)


def _shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` with ``share`` and ``weight`` of a beta distribution, started from the one of the level ``above``.

    ``above`` is a struct of share and weight. What groups differ by is learnt
    from all of them: under a beta-binomial distribution of that width their
    counts ``bad`` of ``pages`` scatter around the expected ones as much as they do. A
    start that is itself uncertain has less weight.
    """
    share = F.col("above.share")
    by_chance = F.col("pages") * share * (1 - share)
    excess = (F.col("bad") - F.col("pages") * share) ** 2 - by_chance
    # Groups count alike here, however many pages they have.
    likeness = F.coalesce(F.avg(F.try_divide(excess, (F.col("pages") - 1) * by_chance)), F.lit(0.5))
    learnt = groups.agg(F.least(F.greatest(likeness, F.lit(0.001)), F.lit(0.9)).alias("likeness"))
    weighed = groups.crossJoin(F.broadcast(learnt))
    # Variances add up: that of the level above, and that of the groups around it.
    start = 1 / F.least(F.col("likeness") + 1 / (F.col("above.weight") + 1), F.lit(0.9)) - 1
    weighed = weighed.withColumn("start", start).withColumn("weight", F.col("start") + F.col("pages"))
    return weighed.withColumn("share", (F.col("start") * share + F.col("bad")) / F.col("weight")).drop("start", "likeness", "above")


def host_reputations(hosts: DataFrame) -> DataFrame:
    """``hosts`` with ``bad_share`` and ``least_share``, estimated for each from all.

    ``hosts`` has each ``host`` once, with its known ``pages`` and how many of
    them are ``bad``, either of which may be 0. ``least_share`` is the lower
    bound of the share, ``DOUBT`` standard deviations below it.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    placed = hosts.withColumns({"domain_": domain, "suffix_": suffix})
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = stored(placed.groupBy("suffix_", "domain_").agg(*sums), "domains")
    # One page of each kind is added, so that no share is certain from the start.
    known, bad = F.coalesce(F.sum("pages"), F.lit(0)) + 2, F.coalesce(F.sum("bad"), F.lit(0)) + 1
    overall = domains.agg(F.struct((bad / known).alias("share"), known.cast("double").alias("weight")).alias("above"))
    above = F.struct("share", "weight").alias("above")
    suffixes = _shrunk(domains.groupBy("suffix_").agg(*sums).crossJoin(F.broadcast(overall)))
    domains = _shrunk(domains.join(suffixes.select("suffix_", above), "suffix_"))
    found = _shrunk(placed.join(domains.select("suffix_", "domain_", above), ["suffix_", "domain_"]))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    bounds = {"bad_share": F.col("share"), "least_share": F.greatest(F.lit(0.0), F.col("share") - DOUBT * deviation)}
    return found.withColumns(bounds).select(*hosts.columns, *bounds)


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, bad_share`` for each row of ``pages``.

    ``rules`` are tuples of verdict (``allow`` or ``block``), host and path.
    The longest that fits decides; ``rule`` names it and is null if the host's
    reputation does. ``bad_share`` is the estimated share of blocked pages of
    the host. Null addresses and those without ``://`` have an empty host,
    which is judged like any other. Repeated rows are judged each, and count each.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("ruling", rule_for(F.col("host"), F.col("path"), rules))
    known = F.count("ruling.verdict"), F.count(F.when(F.col("ruling.verdict") == "block", 1))
    hosts = stored(ruled.groupBy("host").agg(F.count("*").alias("rows"), known[0].alias("pages"), known[1].alias("bad")), "hosts")
    total = hosts.agg(F.sum("rows")).first()[0] or 0
    facts = host_reputations(hosts).select("host", "rows", "bad_share", (F.col("least_share") > LIMIT).alias("bad"))
    judged = with_facts(ruled, facts, ["host"], "rows", total)
    verdict = F.coalesce("ruling.verdict", F.when(F.col("bad"), "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "ruling.rule", verdict.alias("verdict"), "bad_share")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep, by ``PAGE_RULES`` and the reputation of their hosts."""
    return judge_addresses(read_table(spark, source_dir, "pages"), PAGE_RULES)

"""Judge web pages by rules, and by the reputation of their host where no rule fits.

Pages with a known outcome give every host a share of blocked pages.  Few pages
say little, so the share is shrunk: a host's beta prior is centred on its
registered domain, a domain's on its suffix, a suffix's on all pages.  How
strongly each level pulls is learned from how much the groups under it differ.
A page is blocked when the lower posterior bound of its host passes one half.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")

# The usual suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp",
                 "com.br", "com.cn", "co.in", "co.kr", "co.nz", "co.za", "com.mx", "com.tr")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, null if none does.

    A rule ``(verdict, "domain/path")`` fits the domain, its subdomains and
    every path that starts with its own.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _groups(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Suffix and registered domain of a host, without its port; an IP address is a domain of its own."""
    host = F.regexp_replace(host, r":[0-9]*\z", "")
    address = host.rlike(r"\A([0-9]+(\.[0-9]+){3}|\[.*\])\z")
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.lit(n), F.size(labels)), n), ".")
    long = last(2).isin(*suffixes)
    return {"suffix": F.when(address, "").when(long, last(2)).otherwise(last(1)),
            "domain": F.when(address, host).when(long, last(3)).otherwise(last(2))}


def host_reputation(outcomes: DataFrame, z: float = 1.645, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``host, share, lower, upper`` for every host of ``outcomes``.

    ``suffixes`` lists the suffixes of two labels under which domains are registered.

    ``outcomes`` holds ``host`` and ``blocked`` (true, false or null for pages
    without a known outcome).  Counts are exact over all rows.
    """
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"),
                                         F.count_if("blocked").alias("k")).withColumns(_groups(F.col("host"), suffixes))
    prior = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("mean"))
    level = prior.withColumn("all", F.lit(1))
    hosts = hosts.withColumn("all", F.lit(1))
    above = "all"
    for name in LEVELS:
        keys = list(dict.fromkeys([above, name]))
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(level, above)
        # Moments of a beta-binomial: the spread beyond chance gives the prior's weight in pages.
        size, miss = F.col("n"), F.col("k") - F.col("n") * F.col("mean")
        chance = F.col("mean") * (1 - F.col("mean"))
        spread = groups.where("n > 1").agg(
            F.try_divide(F.sum(miss * miss - size * chance), F.sum(size * (size - 1) * chance)).alias("rho"))
        rho = F.least(F.greatest(F.coalesce("rho", F.lit(0.5)), F.lit(0.001)), F.lit(0.5))
        weight = spread.select((1 / rho - 1).alias("weight"), F.lit(1).alias("_one"))
        level = (groups.withColumn("_one", F.lit(1)).join(F.broadcast(weight), "_one")
                       .select(name, F.col("weight") + F.col("n"),
                               ((F.col("k") + F.col("weight") * F.col("mean")) / (F.col("n") + F.col("weight")))
                               .alias("mean")).toDF(name, "pages", "mean"))
        above = name
    error = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + 1))
    return level.select("host", F.col("mean").alias("share"), F.greatest(F.lit(0.0), F.col("mean") - error).alias("lower"),
                        F.least(F.lit(1.0), F.col("mean") + error).alias("upper"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url",
                threshold: float = 0.5, blocked: str | None = None, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``key, host, path, rule, verdict, share, lower`` for every page.

    Pages that a rule decides, and those whose boolean column ``blocked`` is
    known, are the outcomes the other pages are judged by.  Null urls have an empty host and share its reputation; repeated rows
    each return a row; an empty table gives no rows.
    """
    host, path = url_parts(F.col(url))
    label = F.col(blocked) if blocked else F.lit(None).cast("boolean")
    parsed = pages.select(key, host.alias("host"), path.alias("path"), label.alias("_label"))
    parsed = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    outcome = F.coalesce("_label", F.col("_rule.verdict") == "block")
    known = host_reputation(parsed.select("host", outcome.alias("blocked")), suffixes=suffixes)
    own = F.when(F.col("lower") > threshold, "block").otherwise("allow")
    return (parsed.join(known, "host", "left")
                  .select(key, "host", "path", "_rule.rule",
                          F.coalesce("_rule.verdict", own).alias("verdict"), "share", "lower"))

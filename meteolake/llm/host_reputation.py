"""Judge URLs by explicit rules, and hosts without a rule by their reputation.

A host's reputation is its share of bad pages among those with a known outcome. Few hosts have
enough of them, so the share is drawn towards that of the registered domain, the domain's towards
that of its suffix, and the suffix's towards that of all pages (beta-binomial priors). How strongly
is learnt from how much hosts of one domain, or domains of one suffix, differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.session import checkpoint_root

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """The path after the host, up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a verdict and a host with the start of a path, such as ``("block", "net/es/")``. It
    fits the host and its subdomains. Of equal rules with both verdicts, block holds. Rules become
    one expression, which suits lists of some hundreds.
    """
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1], r[0] != "block")):
        domain, _, start = rule.partition("/")
        fits = (F.col(host) == domain) | F.col(host).endswith(f".{domain}")
        cases.append(F.when(fits & F.col(path).startswith(f"/{start}"), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def registered_domain(host: Column | str) -> Column:
    """The last two labels of a host, three under a two-label suffix; addresses and single labels stay whole."""
    name = F.regexp_replace(host, r":\d*$", "")
    double = F.substring_index(name, ".", -2).isin(*TWO_LABEL_SUFFIXES)
    domain = F.when(double, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(name.rlike(r"^[\d.]+$|^\["), name).otherwise(domain)


def _strength(children: DataFrame) -> float:
    """How many outcomes the parent's share is worth, from the spread of the children (moment estimate)."""
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("prior")))
    spread = F.pow(F.col("bad") - F.col("n") * p, 2) / (F.col("n") * p * (1 - p))
    found = children.where("n > 0").agg(F.sum(spread), F.count("*"), F.sum("n")).first()
    excess, free = (found[0] or 0) - found[1], (found[2] or 0) - found[1]
    likeness = min(0.99, max(0.001, excess / free)) if free > 0 else 0.5
    return 1 / likeness - 1


def host_reputation(pages: DataFrame, deviations: float = 2.33) -> DataFrame:
    """One row per host: ``host``, ``bad_share`` and ``bad_at_least``, the lower bound of the posterior.

    ``pages`` has ``host`` and ``bad``: 1 or true for a bad outcome, 0 or false for a good one, null if
    unknown. Pages are first summed per host, so a host with very many of them costs no more than
    others; that table is checkpointed and all else is computed from it. Hosts without outcomes get
    what their domain, suffix or all pages suggest; without any outcomes at all the share is one half.
    """
    checkpoint_root(pages.sparkSession)
    levels = ["suffix", "domain", "host"]
    hosts = (
        pages.where("host is not null")
        .groupBy("host")
        .agg(F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
        .withColumn("domain", registered_domain("host"))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.(?=\D)", ""))
        .checkpoint()
    )
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = F.lit(((total[0] or 0) + 0.5) / ((total[1] or 0) + 1))
    known = hosts.select("suffix").distinct().select("suffix", overall.alias("prior"), F.lit(total[1] or 0).alias("worth"))
    for level, below in zip(levels, [*levels[1:], None]):
        rows = hosts.groupBy(*levels[: levels.index(level) + 1]).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        rows = rows.join(known, "suffix" if level == "suffix" else levels[levels.index(level) - 1])
        # A parent that few outcomes support can't speak with more weight than they have.
        strength = F.least(F.lit(_strength(rows)), F.col("worth") + 1)
        weight = F.col("n") + strength
        share = (F.col("bad") + strength * F.col("prior")) / weight
        if below:
            known = rows.select(level, share.alias("prior"), weight.alias("worth"))
    deviation = F.sqrt(share * (1 - share) / (weight + 1))
    return rows.select("host", share.alias("bad_share"), F.greatest(F.lit(0.0), share - deviations * deviation).alias("bad_at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], limit: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to pages with ``page_id`` and ``url``.

    The longest fitting rule decides. The pages it decides are the known outcomes from which hosts
    get their reputation; pages without a rule are blocked if their host's share of bad pages is
    above ``limit`` even at the lower bound, else allowed. Null urls and urls without a host are
    judged as one host with an empty name. Every row is kept, repeated ones too.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = urls.withColumn("match", matching_rule("host", "path", rules))
    outcome = F.when(F.col("match").isNotNull(), F.col("match.verdict") == "block")
    reputation = host_reputation(urls.select("host", outcome.alias("bad")))
    learnt = F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")
    return urls.join(reputation, "host", "left").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", learnt).alias("verdict"), "bad_share"
    )

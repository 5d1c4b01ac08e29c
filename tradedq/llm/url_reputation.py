"""URL filtering by listed rules and by the reputation of hosts.

Explicit rules decide where one fits. Elsewhere a host is judged by labelled pages. Few hosts have
many labels, so the share of bad pages is estimated level by level: a suffix leans on all pages,
a registered domain on its suffix and a host on its domain, each through a beta-binomial prior
whose strength is fitted to how much the level's shares really differ. A host is blocked when even
the lower bound of its estimate is above the limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedq.llm.storage import small_side, stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Second-level labels under which country registries register domains, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Share of bad pages above which a host is blocked, and how many standard deviations to allow for.
MOST_BAD, DEVIATIONS = 0.5, 1.645
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, query, fragment or end; A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits: its host is the url's or a parent domain, its path a prefix."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _levels(hosts: DataFrame) -> DataFrame:
    """Add the suffix and registered domain of each host; numeric addresses stand for themselves."""
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    count = F.size(labels)
    shared = (F.length(F.element_at(labels, -1)) == 2) & (count > 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_LABELS)
    width = F.when(shared, 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(count - n + 1, F.lit(1)), n), ".")
    address = F.col("host").rlike(r"^[\d.]+(:\d*)?$|^\[")
    return hosts.withColumns({"suffix": F.when(address, F.col("host")).otherwise(last(width)), "domain": F.when(address, F.col("host")).otherwise(last(width + 1))})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, deviation): the posterior of each host's share of bad pages.

    ``outcomes`` has one row per host with the numbers of its labelled (seen) and bad pages, zeros
    allowed. Without any labelled page every share is 0.
    """
    hosts = _levels(outcomes)
    total = hosts.agg(F.sum("seen"), F.sum("bad")).first()
    priors = hosts.withColumn("prior", F.lit((total[1] or 0) / (total[0] or 1)))
    for level in LEVELS:
        groups = priors.groupBy(level, "prior").agg(F.sum("seen").alias("n"), F.sum("bad").alias("k"))
        spread = groups.agg(
            F.sum(F.pow(F.col("k") - F.col("n") * F.col("prior"), 2)), F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))),
            F.sum(F.col("n").cast("double") * (F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))),
        ).first()
        alike = min(0.5, max(0.001, (spread[0] - spread[1]) / spread[2])) if spread[2] else 0.5
        strength = 1 / alike - 1  # pages that the level above weighs as much as
        share = (F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)
        if level == LEVELS[-1]:
            deviation = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
            return groups.select("host", share.alias("bad_share"), deviation.alias("deviation"))
        priors = priors.drop("prior").join(groups.select(level, share.alias("prior")), level)
    return priors


def filter_urls(pages: DataFrame, outcomes: DataFrame, id: str = "page_id", url: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """One row per page: ``id``, host, path, rule, verdict (allow or block), bad_share, deviation.

    ``outcomes`` has ``id`` and bad (true or false) of labelled pages; rows with a null are ignored
    and a page with both outcomes counts as bad. A null url, or one without ``://``, has an empty
    host and path, and such pages share one reputation. Rows that repeat an id are judged each.
    Other columns are left out. An empty table gives an empty result.
    """
    parsed = stored(pages.select(F.col(id), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")), "page-hosts")
    known = outcomes.where(F.col(id).isNotNull() & F.col("bad").isNotNull()).groupBy(id).agg(F.max(F.col("bad").cast("int")).alias("bad"))
    labelled = parsed.select(id, "host").join(known, id, "left")
    counts = labelled.groupBy("host").agg(F.count("bad").alias("seen"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = small_side(stored(host_reputation(stored(counts, "host-outcomes")), "host-reputation"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    listed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(action)) for action, r in rules], F.lit(None).cast("string"))
    judged = F.when(F.col("bad_share") - DEVIATIONS * F.col("deviation") > MOST_BAD, "block").otherwise("allow")
    return parsed.join(hosts, "host").withColumn("rule", rule).select(id, "host", "path", "rule", F.coalesce(listed, judged).alias("verdict"), "bad_share", "deviation")

"""Judge web pages by their address: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from its labelled pages. The fewer it has, the more it takes from
its registered domain, which takes from its suffix, which takes from all pages (beta-binomial
shrinkage). A host is blocked only if its share is above the limit with some certainty.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import ship_package
from tallyframe.sources.tables import table_path

# (host, path, verdict): the host with its subdomains, and paths that start so. The longest match decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MAX_BAD_SHARE = 0.3
CERTAINTY = 0.95
# Labels below a two-letter country that anyone can register under, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "mil", "ne", "net", "nom", "or", "org", "sch")


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z lower-cased; empty without a ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (host and path joined) that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def suffix_length(parts: Column) -> Column:
    """How many of a host's last labels are a public suffix: two as in co.uk, else one."""
    shared = (F.size(parts) > 2) & (F.length(F.element_at(parts, -1)) == 2) & F.get(parts, F.size(parts) - 2).isin(*SHARED_LABELS)
    return F.when(shared, 2).otherwise(1)


def beta_above(limit: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The probability that a Beta(a, b) variate exceeds `limit`, by the continued fraction of the incomplete beta function."""
    a, b = np.asarray(a, float), np.asarray(b, float)
    # The fraction converges fast below the mean; above it, the mirrored variate is used.
    swap = limit > (a + 1) / (a + b + 2)
    p, q, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - limit, limit)
    gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(gamma(p + q) - gamma(p) - gamma(q) + p * np.log(x) + q * np.log1p(-x)) / p
    value = np.ones_like(p)
    for m in range(300, 0, -1):  # from the innermost term outwards
        even = m * (q - m) * x / ((p + 2 * m - 1) * (p + 2 * m))
        odd = -(p + m) * (p + q + m) * x / ((p + 2 * m) * (p + 2 * m + 1))
        value = 1 + even / (1 + odd / value)
    below = front / (1 - (p + q) * x / (p + 1) / value)
    return np.where(swap, below, 1 - below)


def _shrunk(children: DataFrame, parent: str | None) -> DataFrame:
    """Add to rows of n labelled and bad pages the expected share `mean` and its prior weight `weight`, given the parents' `prior`.

    The prior's weight comes from how much more the children differ than chance explains.
    """
    p = F.col("prior")
    by = children.groupBy(*([parent] if parent else []))
    pairs = F.sum(F.col("n") * (F.col("n") - 1) * p * (1 - p))
    extra = F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) - F.col("n") * p * (1 - p))
    alike = F.least(F.greatest(F.coalesce(F.try_divide(extra, pairs), F.lit(0.01)), F.lit(0.001)), F.lit(0.5))
    weights = by.agg((1 / alike - 1).alias("weight"))
    joined = children.join(weights, parent) if parent else children.crossJoin(F.broadcast(weights))  # a single row
    return joined.withColumn("mean", (F.col("bad") + F.col("weight") * p) / (F.col("n") + F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, domain_bad, mean, certainty): each host's labelled and bad pages, its domain's bad pages, the expected share of bad pages, and how probably it exceeds the limit.

    `outcomes` has one row per page: host, and bad (1, 0, or null if the page has no label).
    """
    ship_package(outcomes.sparkSession)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    parts = F.split("host", r"\.")
    last = lambda n: F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n))
    hosts = hosts.select("host", "n", "bad", last(suffix_length(parts) + 1).alias("domain"), last(suffix_length(parts)).alias("suffix"))
    total = hosts.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0)).alias("prior"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).crossJoin(F.broadcast(total))  # a single row
    suffixes = _shrunk(suffixes, None).select("suffix", F.col("mean").alias("prior"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(suffixes, "suffix")
    domains = _shrunk(domains, "suffix").select("domain", F.col("mean").alias("prior"), F.col("bad").alias("domain_bad"))
    judged = _shrunk(hosts.drop("suffix").join(domains, "domain"), "domain")
    above = F.pandas_udf(lambda bad, good: pd.Series(beta_above(MAX_BAD_SHARE, np.maximum(bad, 1e-9), np.maximum(good, 1e-9))), "double")
    seen = F.col("n") + F.col("weight")
    return judged.select("host", "n", "bad", "domain_bad", "mean", above(F.col("mean") * seen, (1 - F.col("mean")) * seen).alias("certainty"))


def judge_urls(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) of every page.

    The verdict is that of the longest fitting rule, else `block` for hosts whose share of bad pages is with 95% certainty above
    30%, else `allow`. A domain without a bad page of its own is never blocked for its neighbours. A null url, or one without ://, has an empty host and path; all such pages are one host.
    A host without outcomes has the share of its domain; without any outcomes no host is bad. Repeated rows are judged each.
    """
    reputation = host_reputation(outcomes).select("host", F.col("mean").alias("bad_share"), ((F.col("certainty") >= CERTAINTY) & (F.col("domain_bad") > 0)).alias("bad_host"))
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("match", matching_rule(F.col("host"), F.col("path"))).join(reputation, "host", "left")
    own = F.when(F.col("bad_host"), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", own).alias("verdict"), "bad_share")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, bad) per page: its document, named by the first number in its path, is toxic or of low quality."""
    document = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)', 1), '') as bigint)")
    rows = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select("host", document.alias("document"))
    bad = F.greatest(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int"), F.coalesce(F.col("quality") == 0, F.lit(False)).cast("int"))
    marks = labels.filter("toxic is not null or quality is not null").groupBy(F.col("doc_id").cast("long").alias("document")).agg(F.max(bad).alias("bad"))
    return rows.join(marks, "document", "left").select("host", "bad")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "labels"))
    return judge_urls(pages, page_outcomes(pages, labels))

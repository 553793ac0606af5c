"""URL rules, extended to unlisted pages by trust and distrust along host links.

Rules name a host and a path and decide for every page they fit.  For the other
pages the hosts decide: trust starts at hosts whose pages the rules allow and
follows links, as in personalised PageRank; distrust starts at hosts whose pages
the rules block and runs against the links, because linking to blocked hosts
speaks against a host.  A host takes the mean distrust of what it links to, so it
does not matter how many others link there too.  Likewise the trust that links bring
a host is taken as a share of what they would bring if every host were trusted, so
it does not grow with the number of links.  All steps are DataFrame operations on one row per host or per pair
of linked hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.session import new_run_dir, shared_dir

#: Rule texts (host and path) with their verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}

#: Share of a host's score that comes over links; the rest comes from its own pages.
DAMPING = 0.85
#: Scores are final when no host's changes by more than this between two rounds.
TOLERANCE = 0.005
#: A host is blocked from this distrust on, if it also exceeds its trust.
DISTRUST_LIMIT = 0.4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the path."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = (host == domain) | host.endswith("." + domain)
        found.append(F.when(fits & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts: ``source``, ``target``, ``weight``.

    Links in a page count for its host.  A link without a host leads to the
    page's own.  A host and the domain above it also link to each other, since
    one owner runs both.
    """
    linked = F.regexp_extract_all(
        F.coalesce("html", F.lit("")),
        F.lit(r"""(?i)\bhref\s*=\s*["']?(?:(?:https?:)?//([^/?#"'\s>]+)|[^"'\s>])"""), F.lit(1))
    own = pages.select("host", linked.alias("linked"))
    hyperlinks = own.select(
        F.col("host").alias("source"),
        F.explode(F.transform("linked", lambda x: F.when(x == "", F.col("host")).otherwise(
            F.translate(x, _UPPER, _LOWER)))).alias("target"))
    counted = hyperlinks.groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select(F.explode(F.when(F.size(labels) > 2, F.transform(
        F.sequence(F.lit(1), F.size(labels) - 2),
        lambda i: F.struct(F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
                           F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target"))
    ))).alias("pair")).select("pair.*").distinct()
    ties = above.union(above.select("target", "source")).union(hosts.select("host", "host"))
    return (counted.union(ties.select("source", "target", F.lit(1).cast("long")))
            .groupBy("source", "target").agg(F.log1p(F.sum("n")).alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING,
              tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from 0 to 1, once they hardly change any more.

    ``seeds`` has these three columns with the shares of allowed and blocked pages.
    Links never lower a host's distrust below its own share of blocked pages.
    """
    outgoing = links.groupBy("source").agg(F.sum("weight").alias("total"))
    weighed = links.join(outgoing, "source").withColumn("share", F.col("weight") / F.col("total"))
    forward = weighed.select(
        F.col("source").alias("giver"), F.col("target").alias("host"),
        F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    backward = weighed.select(
        F.col("target").alias("giver"), F.col("source").alias("host"), F.lit(0.0), F.col("share"))
    shares = (forward.union(backward).groupBy("giver", "host")
              .agg(F.sum("trust_share").alias("trust_share"),
                   F.sum("distrust_share").alias("distrust_share")).checkpoint())
    start = (shares.select("host").distinct().join(seeds, "host", "left")
             .select("host", F.coalesce("trust", F.lit(0.0)).alias("trust0"), F.lit(1.0).alias("most0"),
                     F.coalesce("distrust", F.lit(0.0)).alias("distrust0")).checkpoint())
    names = {"trust": "trust_share", "most": "trust_share", "distrust": "distrust_share"}
    scores = start.select("host", *[F.col(f"{n}0").alias(n) for n in names], F.lit(1.0).alias("change"))
    path, turn = new_run_dir(links.sparkSession, "url_filter"), 0
    while not scores.filter(F.col("change") > tolerance).isEmpty():
        for _ in range(2):
            given = (shares.join(scores.withColumnRenamed("host", "giver"), "giver").groupBy("host")
                     .agg(*[F.sum(F.col(n) * F.col(share)).alias(f"{n}1") for n, share in names.items()]))
            new = {n: (1 - damping) * F.col(f"{n}0") + damping * F.coalesce(f"{n}1", F.lit(0.0))
                   for n in names}
            new["distrust"] = F.greatest("distrust0", new["distrust"])
            change = F.greatest(F.abs(new["trust"] / new["most"] - F.col("trust") / F.col("most")),
                                F.abs(new["distrust"] - F.col("distrust")))
            scores = start.join(given, "host", "left").join(scores.drop("change"), "host").select(
                "host", *[c.alias(n) for n, c in new.items()], change.alias("change"))
        # A stored table forgets the size estimates of the joins before, which would multiply.
        scores.write.parquet(f"{path}/{turn}")
        scores, turn = links.sparkSession.read.parquet(f"{path}/{turn}"), turn + 1
    others = (shares.filter("giver <> host").join(scores.withColumnRenamed("host", "giver"), "giver")
              .groupBy("host").agg(F.try_divide(F.sum(F.col("trust") * F.col("trust_share")),
                                                F.sum(F.col("most") * F.col("trust_share"))).alias("linked")))
    trust = (1 - damping) * F.col("trust0") + damping * F.coalesce("linked", "trust0")
    return start.join(scores, "host").join(others, "host", "left").select(
        "host", trust.alias("trust"), "distrust")


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page its ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A url that is null or has no ``://`` has an empty host and path, fits no
    rule and is allowed.  Repeated pages stay repeated.
    """
    shared_dir(pages.sparkSession)
    parts = pages.select("page_id", "html", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    named = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    known = named.filter(F.col("host") != "")
    seeds = known.groupBy("host").agg(
        F.avg(F.coalesce(allowed, F.lit(False)).cast("double")).alias("trust"),
        F.avg(F.coalesce(~allowed, F.lit(False)).cast("double")).alias("distrust"))
    scores = propagate(host_links(known), seeds)
    judged = named.drop("html").join(scores, "host", "left")
    bad_host = (F.col("distrust") >= DISTRUST_LIMIT) & (F.col("distrust") > F.col("trust"))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.when(allowed, "allow").when(~allowed, "block").when(bad_host, "block")
        .otherwise("allow").alias("verdict"), "trust", "distrust")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page by the rules, and unlisted ones by their host's links."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)

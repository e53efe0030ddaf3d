"""URL filtering by rules and by trust that spreads over links between hosts.

Rules decide the urls they fit. The other urls follow their host: trust
flows along links from hosts with allowed pages, distrust flows against
the links from hosts with blocked pages (a site that links to a bad site
is suspect), and the larger share decides.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcount.llm.common import ascii_lower, stored

# An anchor's absolute or protocol-relative target; group 1 is its host.
ANCHOR_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


# Parent domains that strangers share, such as co.uk or com.au: a common second level under a country's code.
PUBLIC_SUFFIX = r"^(ac|co|com|edu|gen|go|gob|gov|govt|id|info|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch)\.[a-z]{2}$"


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct ``verdict, rule``, or null.

    A rule is ``(verdict, "host/path")``. It fits its host and all
    subdomains where the url's path starts with the rule's path.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(
        *(F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))) for verdict, rule in ordered)
    )


def host_edges(pages: DataFrame, public_suffix: str = PUBLIC_SUFFIX) -> DataFrame:
    """Weighted host edges ``src, dst, weight`` of pages with ``host`` and ``html``.

    Hyperlinks count once per link. A subdomain and its parent domain are
    linked both ways, since one owner runs both, unless the parent matches
    ``public_suffix``.
    """
    links = (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(ANCHOR_HOST), F.lit(1))).alias("dst"))
        .select(F.col("host").alias("src"), ascii_lower(F.col("dst")).alias("dst"))
        .where("src <> '' and src <> dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = (
        pages.select("host").distinct().where(F.size(labels) > 2)
        .select(suffixes.alias("names"))
        .select(F.explode(F.arrays_zip(F.col("names").alias("child"), F.slice("names", 2, F.size("names")).alias("parent"))).alias("e"))
        .where(~F.col("e.parent").rlike(public_suffix))
        .select("e.child", "e.parent")
        .distinct()
    )
    both = domains.selectExpr("child as src", "parent as dst", "1D as weight").union(
        domains.selectExpr("parent as src", "child as dst", "1D as weight")
    )
    return links.union(both)


def spread(edges: DataFrame, seeds: DataFrame, restart: float = 0.15, tolerance: float = 1e-4, store_every: int = 4) -> DataFrame:
    """Personalised PageRank from several seed sets at once.

    ``edges``: ``kind, src, dst, weight``; ``seeds``: ``kind, host, mass``
    with masses that sum to one per kind. Each round sends a host's score
    along its edges by weight and returns ``restart`` of it to the seeds.
    Rounds go on until ``store_every`` of them reach no new host and change
    the scores by less than ``tolerance`` in all. Returns ``kind, host, score``.
    """
    out = Window.partitionBy("kind", "src")
    shares = (
        edges.repartition("kind", "src")
        .select("kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.sum("weight").over(out)).alias("share"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    base = seeds.select("kind", "host", (F.col("mass") * restart).alias("score"))
    state = seeds.select("kind", "host", F.col("mass").alias("score"))
    reached, settled = -1, False
    while not settled:
        before = state
        for _ in range(store_every):
            flow = state.join(shares, ["kind", "host"]).select(
                "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * (1 - restart)).alias("score")
            )
            state = flow.union(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        state = stored(state, "host-trust")
        changes = state.union(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        hosts, change = changes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.abs("score")), F.lit(0.0))).first()
        reached, settled = hosts, hosts == reached and change < tolerance
    shares.unpersist()
    return state


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5, default: str = "allow", public_suffix: str = PUBLIC_SUFFIX
) -> DataFrame:
    """Judge every page's url by the rules, else by its host's trust.

    ``pages`` has ``page_id, url, html``; other columns are ignored. A host
    is allowed if its trust is at least ``threshold`` of its trust plus
    distrust; a host that neither reaches gets ``default``, as do pages
    without a host (null url or no ``://``). Null html has no links.
    Trust does not pass between hosts that only share a public suffix.
    Repeated pages are each judged. Returns ``page_id, host, path, rule,
    verdict, trust, distrust``.
    """
    host, path = address(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = pages.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("match"))

    seeds = ruled.where("match is not null").groupBy(
        F.when(F.col("match.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host"
    ).agg(F.count(F.lit(1)).alias("n"))
    seeds = stored(seeds, "url-seeds")
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("mass"))

    links = stored(host_edges(pages, public_suffix), "host-edges")
    directed = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").union(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    scores = spread(directed, seeds)
    columns = [F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    hosts = stored(scores.groupBy("host").agg(*columns), "host-verdicts")

    # Rounded, so that the order of summing cannot tip a host at the threshold.
    share = F.round(F.col("trust") / (F.col("trust") + F.col("distrust")), 9)
    by_host = F.when(share >= threshold, "allow").when(share < threshold, "block").otherwise(default)
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), by_host).alias("verdict"), "trust", "distrust",
    )

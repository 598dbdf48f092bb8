"""Apply allow and block rules to URLs, and propagate blocks to each URL's aliases.

Redirects and canonical links declare that two URLs are the same page. They form a graph in which each
connected component holds all URLs of one page. Only built-in DataFrame operations are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from counterfoil.joins import lookup
from counterfoil.llm.columns import row_as_struct
from counterfoil.llm.urls import (
    normalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_url,
)
from counterfoil.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "inherited_rule")


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of `host`, `path` and `action` from a few rules that are written like `example.org/es/`."""
    rules = [
        array(lit(rule), lit(action))
        for action, patterns in ((ALLOW, allow), (BLOCK, block))
        for rule in patterns
    ]
    exploded = spark.range(1, numPartitions=1).select(
        explode(array(*rules).cast("array<array<string>>"))
    )
    url = concat(lit("://"), col("col")[0])
    return exploded.select(*_extract_host_and_path(url), col("col")[1].alias("action"))


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return a `url` and `target` row for each canonical link and meta refresh in the pages' `html`."""
    return pages.select(
        "url", explode(extract_alias_links(col("html"))).alias("target")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule`, and a `verdict`.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties broken
    in favour of allow rules, then alphabetically. A URL that matches a rule gets that rule's verdict, so an
    explicit allow is never overridden. An unmatched URL is blocked if it is a direct or transitive alias of a URL
    that a rule blocks, even one that is not in `pages`; `inherited_rule` then holds that rule.

    `aliases` has a `url` and a possibly relative `target`, from `extract_aliases`, crawler redirects, or both.
    Aliases and rules containing nulls are ignored. A URL that is null or lacks `://` gets an empty host and path, and
    is allowed. Large rule sets are supported: they are joined, and broadcast only if Spark finds them small enough.
    """
    rules = materialize(
        rules.select("host", "path", "action").dropna().where("host != ''").distinct()
    )
    with scratch_scope(pages.sparkSession) as retain:
        inherited_blocks = retain(_propagate_block_rules(aliases, rules))
    url = col("url")
    parsed = pages.select(
        row_as_struct(pages, _OUTPUT_COLUMNS),
        *_extract_host_and_path(url),
        normalize_url(url).alias("address")
    )
    with_rules = lookup(parsed, _match_rules(parsed, rules), ["host", "path"], "left")
    with_verdicts = lookup(with_rules, inherited_blocks, "address", "left").withColumns(
        {
            "verdict": coalesce(
                "action", when(col("inherited_rule").isNull(), ALLOW).otherwise(BLOCK)
            ),
            "inherited_rule": when(col("rule").isNull(), col("inherited_rule")),
        }
    )
    return with_verdicts.select("row.*", *_OUTPUT_COLUMNS)


def find_alias_groups(aliases: DataFrame) -> DataFrame:
    """Return each aliased `address` with its connected `component`, shared by all URLs of the same page.

    Uses randomized graph contraction. In each iteration, every node picks a leader from itself and its neighbours
    by the lowest reseeded hash, and edges are rewritten to connect the leaders. Chains shrink by a constant factor
    per iteration, and a high-degree node's edges are only aggregated or joined, never collected.
    """
    source = col("url")
    target = resolve_url(col("url"), col("target"))
    edges = materialize(
        _to_undirected_edges(
            aliases.select(
                normalize_url(source).alias("a"), normalize_url(target).alias("b")
            )
        )
    )
    leader_maps = []
    while not edges.isEmpty():
        leader_maps.append(materialize(_elect_leaders(edges, seed=len(leader_maps))))
        for endpoint in ("a", "b"):
            edges = (
                lookup(edges, leader_maps[-1].toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, col("leader"))
                .drop("leader")
            )
        edges = materialize(_to_undirected_edges(edges))

    components = edges.toDF("address", "component")
    for leaders in reversed(leader_maps):
        joined = lookup(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = materialize(
            joined.select("address", coalesce("component", "leader").alias("component"))
        )
    return components


def _propagate_block_rules(aliases: DataFrame, rules: DataFrame) -> DataFrame:
    members = find_alias_groups(aliases).select(
        "*", *_extract_host_and_path(col("address"))
    )
    block_matches = _match_rules(members, rules).where(col("action") == BLOCK)
    blocked_components = (
        lookup(members, block_matches, ["host", "path"])
        .groupBy("component")
        .agg(F.min("rule").alias("inherited_rule"))
    )
    return lookup(
        members.select("address", "component"), blocked_components, "component"
    ).drop("component")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `action` for each `host` and `path` that matches a rule.

    Path prefixes are generated only at the lengths used by the domain's rules, so both joins are equi-joins and
    a domain with many rules never produces a cross product of its rules and URLs.
    """
    max_host_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n - 1) for n in range(max_host_labels)))
    )
    prefix_lengths = rules.groupBy(col("host").alias("domain")).agg(
        collect_set(F.length("path")).alias("lengths")
    )
    domain_matches = lookup(
        urls.select("host", "path", explode(domains).alias("domain")),
        prefix_lengths,
        "domain",
    )
    prefixes = domain_matches.withColumn(
        "prefix", explode(transform("lengths", lambda length: left("path", length)))
    )
    matches = prefixes.join(
        rules.toDF("domain", "prefix", "action"), ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    best_match = F.min(
        struct((-F.length(rule)).alias("shortness"), "action", rule.alias("rule"))
    )
    return (
        matches.groupBy("host", "path")
        .agg(best_match.alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("address"), least(a, b).alias("offer")
    )
    return candidates.groupBy("address").agg(F.min("offer")["leader"].alias("leader"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    return extract_host(url).alias("host"), extract_path(url).alias("path")

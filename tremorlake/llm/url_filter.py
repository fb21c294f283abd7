"""Allow or block pages by URL, propagating rules across URL aliases.

Redirects and canonical links define a graph whose connected components are alias groups. A URL
that matches no rule inherits the rule of one of its aliases. Only URLs are shuffled: the page HTML
is scanned once and never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tremorlake.llm.urls import (
    extract_canonical_and_refresh_urls,
    resolve_url,
    normalize_url,
    url_host,
    url_path,
)
from tremorlake.operators.components import connected_components
from tremorlake.storage.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Default policy as (action, host, path prefix) tuples.
DEFAULT_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple] = DEFAULT_RULES
) -> DataFrame:
    return spark.createDataFrame(list(rules), "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group``
    and ``alias_rule``.

    A rule (``action``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the page's path. The longest match determines the verdict, and allow rules win ties.
    A page with no match falls back to ``alias_rule``, the rule of one of its aliases: it is blocked
    if an alias is blocked and none is explicitly allowed. Otherwise it is allowed.

    Aliases come from the pages' ``html`` and from ``redirects`` (``source``, ``target``), such as a
    crawler log. They need not appear in ``pages``, and may form chains and cycles.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed.
    Rules and redirects containing nulls are ignored. Pages are deduplicated by ID and URL, and
    other columns are ignored.
    """
    page_refs = materialize(
        pages.select(
            "page_id",
            "url",
            extract_canonical_and_refresh_urls(col("html")).alias("references"),
        )
    )
    links = page_refs.select("url", explode("references").alias("reference")).select(
        col("url").alias("source"),
        resolve_url(col("reference"), col("url")).alias("target"),
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links)
    link_urls = links.select(explode(array("source", "target")).alias("url"))
    urls = page_refs.select("page_id", "url", lit(True).alias("is_page")).unionByName(
        link_urls, allowMissingColumns=True
    )
    urls_with_rules = materialize(
        _match_rules(urls, rules)
        .withColumn("node", normalize_url(col("url")))
        .drop("url")
    )
    edges = links.select(
        *(normalize_url(col(name)).alias(name) for name in links.columns)
    )
    aliases = connected_components(edges.filter("source != target").distinct())
    urls_with_groups = materialize(
        urls_with_rules.join(aliases, "node", "left")
        .withColumn("alias_group", coalesce("component", "node"))
        .drop("node", "component")
    )
    # "allow" sorts before "block", which gives it precedence.
    group_rules = materialize(
        urls_with_groups.filter("rule IS NOT NULL")
        .groupBy("alias_group")
        .agg(F.min(struct("action", "rule")).alias("shared"))
    )
    return (
        urls_with_groups.filter("is_page")
        .join(group_rules, "alias_group", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("action", "shared.action", lit(ALLOW)).alias("verdict"),
            "alias_group",
            when(isnull("rule"), col("shared.rule")).alias("alias_rule"),
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate URLs and add ``host``, ``path``, and the best matching ``rule`` and ``action``.

    Each host suffix is joined to the lengths of its rules' path prefixes, then equi-joined to the
    rules on suffix and prefix. This scales to millions of rules, even for a single host.
    """
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules = materialize(
        valid_rules.selectExpr("action", "lower(host) ending", "path prefix").distinct()
    )
    max_labels = rules.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    parsed = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    prefix_lengths = rules.groupBy("ending").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidates = (
        parsed.withColumn("ending", explode(array_distinct(host_suffixes)))
        .join(materialize(prefix_lengths), "ending", "left")
        .withColumn(
            "prefix", explode_outer(transform("lengths", lambda n: left("path", n)))
        )
        .join(rules, ["ending", "prefix"], "left")
    )
    rule = concat("ending", "prefix")
    sort_key = struct((-length(rule)).alias("brevity"), "action", rule.alias("rule"))
    return (
        candidates.groupBy(*parsed.columns)
        .agg(F.min(when(isnotnull("action"), sort_key)).alias("best"))
        .select(*parsed.columns, "best.rule", "best.action")
    )

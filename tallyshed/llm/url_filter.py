"""Classify URLs with allow and block rules, falling back to link graph scores.

A URL's host runs from its first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
The path follows, up to `?` or `#`. Both are empty if the URL is null or has no `://`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    when,
)

from tallyshed.llm.columns import lower_ascii, pack_row, text_or_empty, unpack_row
from tallyshed.llm.link_trust import host_verdict, propagate_trust
from tallyshed.operators.dimensions import join_dimension
from tallyshed.workspace import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor with an absolute or protocol-relative href.
_ANCHOR_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]++)"""
)


def extract_host(url: Column) -> Column:
    """Extract the host of a URL, including any port or username."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path of a URL."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract (host, target) edges from the anchors in `html`, deduplicated per page.

    Relative links, pages without HTML and pages without a host produce no rows.
    """
    targets = array_distinct(regexp_extract_all("html", lit(_ANCHOR_PATTERN), 1))
    source_pages = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host != ''"
    )
    links = source_pages.select("host", explode(targets).alias("target"))
    return links.withColumn("target", lower_ascii(col("target")))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    fallback_verdict: Column | None = None,
    **trust_options
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and host scores to every row, preserving duplicates.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to a block and then to the longer host. Its verdict is final.
    Rules also seed trust propagation: a host's trust is the fraction of its pages allowed minus the
    fraction blocked, and a negative value seeds distrust. A page with no matching rule is classified
    by its host's propagated `trust` and `distrust`, which are 0 for an empty host.

    Args:
        pages: rows with a `url`.
        rules: any number of (verdict, host, path) rows. A null path matches all paths. Rules
            without a host, or with a verdict other than `allow` or `block`, are ignored.
        links: rows of (host, target), as returned by `extract_host_links`.
        fallback_verdict: verdict expression over `trust` and `distrust`; see `host_verdict`.
        trust_options: keyword arguments passed to `propagate_trust`.
    """
    url = col("url")
    rows = pack_row(
        pages, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rows = rows.withColumn("spread", F.hash("path", spark_partition_id()))
    host_rules = materialize(
        _rules_by_host(rows.select("host").distinct(), rules), "host-rules"
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    vote = (
        when(col("verdict") == "allow", 1)
        .when(col("verdict") == "block", -1)
        .otherwise(0)
    )
    seeds = (
        join_dimension(rows.select("host", "path"), host_rules, "host")
        .withColumn("verdict", best_rule["verdict"])
        .groupBy("host")
        .agg(avg(vote).alias("trusted"), avg(-vote).alias("blocked"))
    )
    scores = propagate_trust(
        links.filter("host != '' AND target != ''"), seeds, **trust_options
    )
    hosts = materialize(host_rules.join(scores, "host", "full"), "hosts")
    fallback_verdict = host_verdict() if fallback_verdict is None else fallback_verdict
    classified = (
        join_dimension(rows, hosts, "host", spread_by="spread")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("best", best_rule)
        .withColumns(
            {
                "rule": col("best.rule"),
                "verdict": coalesce("best.verdict", fallback_verdict),
            }
        )
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each host and its parent domains, as structs that sort by precedence."""
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''").select(
        "verdict",
        lower_ascii(col("host")).alias("domain"),
        text_or_empty("path").alias("path"),
    )
    rule_name = concat("domain", "path")
    rule_struct = struct(
        length(rule_name).alias("length"),
        "verdict",
        length("domain").alias("host_length"),
        rule_name.alias("rule"),
        "path",
    )
    domain_rules = rules.groupBy("domain").agg(collect_set(rule_struct).alias("rules"))
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    host_domains = hosts.withColumn("domain", explode(array_distinct(domains)))
    matched = join_dimension(host_domains, domain_rules, "domain").filter(
        isnotnull("rules")
    )
    return matched.groupBy("host").agg(flatten(collect_list("rules")).alias("rules"))

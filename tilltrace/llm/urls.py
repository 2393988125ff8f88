"""URL filtering using explicit allow/block rules and path templates learned from labelled pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    format_string,
    get,
    length,
    lit,
    log,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sign,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tilltrace.llm.corpus import ascii_lower, pack_columns, unpack_columns
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.sinks.folders import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Matches the dynamic parts of a path segment: UUIDs, long hexadecimal IDs and numbers.
_VARIABLE_PATTERN = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}|[0-9]+"
)


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for learning and scoring path templates.

    Attributes:
        min_urls: segments with fewer URLs than this under a tree node become wildcards.
        min_z: minimum difference in bad-page rate, in standard errors, to split a branch from its
            siblings. The threshold rises with the number of siblings to correct for multiple
            comparisons. Branches with no significant difference are merged.
        prior_pages: smoothing strength as a pseudo-count of pages. A template's bad-page rate is
            smoothed towards the rest of its host, which is in turn smoothed towards the global rate.
        max_purity: templates with a smoothed bad-page rate above this threshold are blocked.
    """

    min_urls: int = 5
    min_z: float = 2.5
    prior_pages: float = 5.0
    max_purity: float = 0.6


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    config: TemplateConfig = TemplateConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` based on the `url` column.

    `rules` has columns `host`, `path` and `verdict` ('allow' or 'block'). A rule matches by path
    prefix on its host and all subdomains. The longest rule takes precedence, with ties broken by
    the longer host, then 'block'. URLs with no matching rule are classified by their template.
    Templates are learned from `is_bad`, a boolean label that is null for unlabelled rows. In a
    template, `*` is a dynamic or uninformative segment, and `{a|b}` or `{a|...|z}` are merged branches.

    A URL that is null or lacks '://' gets an empty host and path. Rules containing nulls are
    ignored. Paths are never truncated, and duplicate rows are all counted. Without labels, every
    purity is 0. Input columns are preserved unless overwritten by an added column. Empty input
    returns an empty DataFrame.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pack_columns(
        pages,
        ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        lit(is_bad).cast("boolean").alias("bad"),
    )
    segments = array_remove(
        split(regexp_replace("path", _VARIABLE_PATTERN, WILDCARD), "/"), ""
    )
    parsed = parsed.withColumn("shape", segments)
    shapes = materialize(
        parsed.groupBy("host", "shape").agg(
            F.count("*").alias("urls"),
            F.count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
    )
    purities = _add_template_purity(_assign_templates(shapes, config), config)
    shape_lookup = lookup_join(purities, _collect_host_rules(shapes, rules), ["host"])
    scored = salted_lookup_join(parsed, materialize(shape_lookup), ["host", "shape"])

    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    template_verdict = when(col("purity") > config.max_purity, BLOCK).otherwise(ALLOW)
    scored = scored.withColumn("rule", best_rule).withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", template_verdict),
        }
    )
    return unpack_columns(
        scored, "host", "path", "rule", "verdict", "template", "purity"
    )


def _collect_host_rules(shapes: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect `rules` for each host and its parent domains. The greatest struct takes precedence."""
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_domain_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    name = concat("domain", "path").alias("name")
    rule = struct(
        length(name).alias("length"),
        length("domain").alias("depth"),
        "verdict",
        name,
        "path",
    )
    domains = transform(
        sequence(lit(1), lit(max_domain_depth)),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    hosts = shapes.select("host").distinct()
    hosts = hosts.select("host", explode(array_distinct(domains)).alias("domain"))
    return (
        lookup_join(
            hosts, rules.select("domain", rule.alias("rule")), ["domain"], "inner"
        )
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def _add_group_totals(df: DataFrame, key: str, *count_cols: str) -> DataFrame:
    """Add a `<key>_<column>` total for each of `count_cols`, grouped by `key`."""
    totals = df.groupBy(key).agg(
        *(F.sum(name).alias(f"{key}_{name}") for name in count_cols)
    )
    return lookup_join(df, totals, [key], "inner")


def _assign_templates(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Assign a `template` to each path shape by building a tree for each host, top-down.

    Branches under a `node` are merged down to the first depth with a significant difference. There
    they split into groups with higher, lower and baseline bad-page rates. Each group becomes a node
    that is retested from that depth. An iteration tests all depths at once, so the number of
    iterations depends on how deeply splits are nested rather than on path length.
    """
    wildcards = array_repeat(lit(WILDCARD), size("shape"))
    active = shapes.withColumns(
        {"node": xxhash64("host"), "top": lit(0), "names": wildcards}
    )
    completed = []
    while True:
        split_metrics = Observation()
        branches = _classify_branches(active, config)
        branches = materialize(
            branches.observe(split_metrics, expr("count_if(side != 0) AS count"))
        )
        if not split_metrics.get["count"]:
            break
        split_shapes = materialize(_descend_first_split(active, branches))
        completed.append(split_shapes.filter("top IS NULL"))
        active = split_shapes.filter("top IS NOT NULL")
    template = concat(lit("/"), array_join("names", "/")).alias("template")
    return union_by_name(active, *completed).select(*shapes.columns, template)


def _classify_branches(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Test each branch's bad-page rate against its siblings: `side` is 1 (higher), -1 (lower) or 0."""
    sums = [F.sum(name).alias(name) for name in ("urls", "labelled", "bad")]
    segment = when(col("urls") < config.min_urls, WILDCARD).otherwise(col("segment"))
    branches = (
        shapes.select("*", posexplode("shape").alias("depth", "segment"))
        .filter("depth >= top")
        .groupBy("node", "depth", "segment")
        .agg(*sums)
        .groupBy("node", "depth", segment.alias("segment"))
        .agg(*sums)
        .withColumns({"fork": xxhash64("node", "depth"), "tested": sign("labelled")})
    )
    branches = _add_group_totals(branches, "fork", "labelled", "bad", "tested")

    bad, labelled, total_bad, total_labelled = (
        col(name).cast("double")
        for name in ("bad", "labelled", "fork_bad", "fork_labelled")
    )
    # The likelihood-ratio statistic approximates z squared and also works for small counts.
    split_ll = _log_likelihood(bad, labelled) + _log_likelihood(
        total_bad - bad, total_labelled - labelled
    )
    threshold = config.min_z**2 + 2 * log(col("fork_tested") - 1)
    is_significant = (
        2 * (split_ll - _log_likelihood(total_bad, total_labelled)) >= threshold
    )
    side = when(
        is_significant, sign(bad * total_labelled - total_bad * labelled)
    ).otherwise(0)
    return branches.select("node", "depth", "segment", side.cast("int").alias("side"))


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at their observed positive rate."""
    terms = (
        when(n > 0, n * log(n / total)).otherwise(0)
        for n in (positives, total - positives)
    )
    return sum(terms)


def _descend_first_split(shapes: DataFrame, branches: DataFrame) -> DataFrame:
    """Assign each shape to a child of its node's first split. `top` is null if it reaches no split."""
    first_splits = (
        branches.filter("side != 0").groupBy("node").agg(F.min("depth").alias("depth"))
    )
    branches = materialize(
        lookup_join(branches, first_splits, ["node", "depth"], "inner")
    )
    has_wildcard = bool_or(col("segment") == WILDCARD)
    first = F.min("segment")
    last = F.max("segment")
    count = F.count("*")
    branch_name = (
        when(has_wildcard, WILDCARD)
        .when(count == 1, first)
        .when(count == 2, format_string("{%s|%s}", first, last))
        .otherwise(format_string("{%s|...|%s}", first, last))
    )
    splits = (
        branches.groupBy("node", "depth", "side")
        .agg(
            branch_name.alias("name"),
            when(has_wildcard, col("side")).alias("variable_side"),
        )
        .groupBy("node", "depth")
        .agg(
            map_from_entries(collect_list(struct("side", "name"))).alias("name_of"),
            F.max("variable_side").alias("variable_side"),
        )
    )
    joined = lookup_join(shapes, splits, ["node"]).withColumn(
        "segment", get("shape", "depth")
    )
    joined = lookup_join(joined, branches.drop("depth"), ["node", "segment"])
    side = coalesce("side", "variable_side")
    split_depth = expr("if(segment IS NULL, NULL, depth)")

    def rename_segment(name: Column, depth: Column) -> Column:
        return when(depth == split_depth, col("name_of")[side]).otherwise(name)

    updates = {
        "node": xxhash64("node", side),
        "top": split_depth,
        "names": transform("names", rename_segment),
    }
    return joined.withColumns(updates).select(*shapes.columns)


def _add_template_purity(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Add `purity`, the smoothed bad-page rate of each shape's template."""
    global_rate = (
        shapes.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    shapes = shapes.withColumn("leaf", xxhash64("host", "template"))
    leaves = shapes.groupBy("host", "leaf").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )

    def smooth_rate(bad_expr: str, labelled_expr: str, prior: Column) -> Column:
        prior_weight = config.prior_pages
        rate = try_divide(
            expr(bad_expr) + prior_weight * prior, expr(labelled_expr) + prior_weight
        )
        return coalesce(rate, prior)

    host_prior = smooth_rate(
        "host_bad - bad", "host_labelled - labelled", lit(global_rate)
    )
    purity = smooth_rate("bad", "labelled", host_prior).alias("purity")
    leaves = _add_group_totals(leaves, "host", "labelled", "bad").select("leaf", purity)
    return lookup_join(shapes, leaves, ["leaf"], "inner").select(
        "host", "shape", "template", "purity"
    )

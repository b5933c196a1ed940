"""URL filtering with explicit rules and learned path templates, using DataFrame operations.

The paths of each host form a tree. Level by level, the variable parts of segments are replaced by
placeholders, and sibling branches whose labels don't differ significantly are merged into the
wildcard `*`. A leaf of the merged tree is a template such as `/*/tag/{n}`. It is blocked if its
labelled pages, after smoothing, are almost all unwanted.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from gondola.functions.numbers import as_double
from gondola.operators.joins import join_aggregates
from gondola.session import checkpoint_frame

# The variable parts of a path segment and their placeholders: hashes and UUIDs, then numbers.
PLACEHOLDERS = {r"[0-9a-fA-F][0-9a-fA-F-]{15,}": "{id}", r"[0-9]+": "{n}"}


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and classifying path templates.

    A branch keeps its name if its unwanted rate is at least `distinct_z` standard errors from that
    of its siblings. Paths are truncated to `depth` segments. A template's purity is its unwanted
    rate after additive smoothing with `pseudo_count` pages per class.
    """

    depth: int = 8
    distinct_z: float = 3.0
    pseudo_count: float = 1.0
    reject_purity: float = 0.9


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    unwanted: Column | None = None,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each page, returning page_id, host, path, rule, verdict, template and purity.

    A rule (verdict, host, path) matches its host and all subdomains by path prefix. The longest
    matching rule takes precedence, and ties go to "block". If no rule matches, the template sets
    the verdict. Templates are learned from the rule verdicts and from `unwanted`, a boolean column
    of review labels that is null for unreviewed pages.

    A null URL, or one without "://", has an empty host and path. A template with no labels has
    purity 0.5 and is allowed. Duplicate rows are all classified and counted. Long URLs are matched
    in full, other columns are ignored, and empty input gives empty output.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        (lit(None) if unwanted is None else unwanted).cast("boolean").alias("reviewed"),
    )
    verdicts_df = checkpoint_frame(
        _apply_rules(parsed_df, rules).withColumn(
            "shape", _normalise_path_segments(config.depth)
        )
    )
    label = coalesce("reviewed", col("verdict") == "block")
    leaves = verdicts_df.groupBy("host", "shape").agg(
        count(label).alias("labelled"), count_if(label).alias("unwanted")
    )
    template_verdict = when(col("purity") >= config.reject_purity, "block").otherwise(
        "allow"
    )
    return join_aggregates(
        verdicts_df, _learn_templates(leaves, config), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _apply_rules(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule and its verdict. Joining per host scales to millions of rules."""
    name = concat("host", "path")
    rule_struct = struct(
        length(name).alias("length"), "verdict", name.alias("rule"), "path"
    )
    rules_by_domain = rules.dropna(subset=["verdict", "host", "path"]).select(
        col("host").alias("domain"), rule_struct.alias("ranked")
    )
    label_counts = sequence(lit(1), regexp_count("host", lit(r"\.")) + 1)
    rules_by_host = (
        parsed_df.select("host")
        .distinct()
        .withColumn("labels", explode(label_counts))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
        .join(rules_by_domain, "domain")
        .groupBy("host")
        .agg(collect_set("ranked").alias("rules"))
    )
    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    return join_aggregates(parsed_df, rules_by_host, ["host"]).select(
        *parsed_df.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("verdict"),
    )


def _normalise_path_segments(depth: int) -> Column:
    """Return the first `depth` path segments, with variable parts replaced by placeholders."""
    path = col("path")
    for pattern, placeholder in PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return F.slice(array_remove(split(path, "/"), ""), 1, depth)


def _learn_templates(leaves: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute the template and purity for each host and normalised path."""
    leaves = checkpoint_frame(leaves.withColumn("template", lit("")))
    max_depth = leaves.agg(F.max(size("shape"))).first()[0] or 0
    for level in range(max_depth):
        leaves = checkpoint_frame(_extend_templates(leaves, level, config.distinct_z))
    purity = (F.sum("unwanted") + config.pseudo_count) / (
        F.sum("labelled") + 2 * config.pseudo_count
    )
    purities = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return join_aggregates(leaves, purities, ["host", "template"]).drop(
        "labelled", "unwanted"
    )


def _extend_templates(leaves: DataFrame, level: int, z_threshold: float) -> DataFrame:
    """Extend each template by one segment, pooling the children of previously merged branches."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    segments_df = leaves.withColumn("segment", get("shape", level))
    branch_stats = (
        segments_df.filter("segment is not null")
        .groupBy(*branch_keys)
        .agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("bad"))
    )
    parent_stats = branch_stats.groupBy(*parent_keys).agg(
        F.sum("n").alias("all_n"),
        F.sum("bad").alias("all_bad"),
        count("*").alias("children"),
    )
    n, bad, all_n, all_bad = map(as_double, ("n", "bad", "all_n", "all_bad"))
    # Pearson's chi-square statistic for the branch against its siblings (the squared z-score).
    chi_square = try_divide(
        all_n * (bad * all_n - all_bad * n) ** 2,
        n * (all_n - n) * all_bad * (all_n - all_bad),
    )
    keep_segment = (col("children") == 1) | (chi_square >= z_threshold**2)
    branch_names = join_aggregates(branch_stats, parent_stats, parent_keys).select(
        *branch_keys, when(keep_segment, col("segment")).otherwise("*").alias("name")
    )
    extended_df = join_aggregates(segments_df, branch_names, branch_keys)
    template = concat_ws("/", "template", "name")
    return extended_df.withColumn("template", template).select(leaves.columns)

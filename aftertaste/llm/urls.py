"""Filter URLs using hand-written rules and path templates learned from labelled pages.

Each host has a tree of path templates. Variable segments, such as numbers, ids and rare names,
become wildcards. Sibling branches with statistically similar labels are merged, which pools their
counts at deeper levels. A template is blocked if its share of bad pages, smoothed towards that of
its parent, is too high. The tree is built one level per iteration, for all hosts at once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import Store, materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Inherently variable path components, replaced in order: hexadecimal ids and UUIDs, then numbers.
_WILDCARDS = (
    (r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+(?![0-9A-Za-z])", "{id}"),
    (r"[0-9]+", "{n}"),
)

# Branches that differ from their siblings are merged if their bad shares round to the same quarter.
_PURITY_STEPS = 4

_COUNT_COLUMNS = ("shapes", "pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TemplateSettings:
    """Parameters for learning path templates.

    A segment needs at least ``min_pages`` pages to stay a literal, and must differ from its
    siblings by ``z_score`` standard errors to get a separate branch. A template's share of bad
    pages is smoothed with ``smoothing`` pseudo-counts at its parent's share. The template is
    blocked if the result is at least ``max_bad_share``.
    """

    min_pages: int = 5
    z_score: float = 3.0
    smoothing: float = 10.0
    max_bad_share: float = 0.6


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return the host, path, rule, verdict, template and smoothed ``bad_share`` for each page.

    ``pages`` has the columns (page_id, url, is_bad), where ``is_bad`` is null for unlabelled pages.

    The longest matching rule sets the verdict, with ties broken by list order. If no rule matches,
    the template sets it. A null URL, or one without ``://``, has an empty host and path. Duplicate
    rows are counted and returned separately. No template is blocked if there are no labels.
    """
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "is_bad", host.alias("host"), path.alias("path"))
    shape = reduce(
        lambda acc, wildcard: regexp_replace(acc, *wildcard), _WILDCARDS, col("path")
    )
    parsed = materialize(parsed.fillna("", ["host", "path"]).withColumn("shape", shape))
    with temporary_tables(pages.sparkSession) as store:
        templates = materialize(_learn_templates(parsed, settings, store))
    scored = lookup_join(parsed, templates, ["host", "shape"], key_rows="pages")
    template_verdict = when(
        col("bad_share") >= settings.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matched = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {rule.verdict!r}"
            )
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        outcome = struct(name.alias("rule"), verdict.alias("verdict"))
        matched = matched.when(
            host_matches & col("path").startswith(rule.path), outcome
        )
    return matched


def _learn_templates(
    pages: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """Learn the template and smoothed bad share per shape (a path with numbers and ids masked)."""
    shapes = store(
        pages.groupBy("host", "shape").agg(
            lit(1).alias("shapes"),
            count("*").alias("pages"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
    )
    global_prior = (
        shapes.select(F.sum("bad") / (F.sum("labelled") + 1)).head()[0] or 0.0
    )
    roots = shapes.groupBy("host").agg(*_sum_counts())
    roots = store(
        roots.select("host", _build_node(lit(""), lit(global_prior), settings))
    )
    shapes = store(lookup_join(shapes, roots, ["host"], key_rows="node.shapes"))

    # Splitting only helps if a template has multiple shapes and both good and bad labels.
    can_split = expr("node.shapes > 1 AND node.bad > 0 AND node.bad < node.labelled")
    leaves = []
    while True:
        segment = get(split("shape", "/"), len(leaves) + 1)
        should_descend = can_split & segment.isNotNull()
        template = concat("node.template", when(segment.isNull(), "").otherwise("/**"))
        leaf_shapes = shapes.filter(~should_descend).withColumn("template", template)
        leaves.append(
            leaf_shapes.select("host", "shape", "pages", "template", "node.bad_share")
        )
        shapes = shapes.filter(should_descend)
        if shapes.isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        shapes = store(
            _descend_one_level(shapes.withColumn("segment", segment), settings, store)
        )


def _descend_one_level(
    shapes: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """Move each shape from its node to the merged branch that its next segment belongs to."""
    shapes = shapes.withColumn("parent", col("node.template"))
    children = shapes.groupBy("host", "parent", "node", "segment").agg(*_sum_counts())
    purity = F.round(_PURITY_STEPS * try_divide("bad", "labelled")).cast("int")
    is_outlier = (col("pages") >= settings.min_pages) & (
        F.abs(_z_score()) >= settings.z_score
    )
    children = store(
        children.withColumn("branch", when(is_outlier, purity).otherwise(-1))
    )

    first = F.min("segment")
    last = F.max("segment")
    num_segments = count("*")
    name = (
        when((num_segments == 1) & (F.sum("pages") >= settings.min_pages), first)
        .when(col("branch") < 0, "*")
        .when(num_segments == 2, format_string("{%s|%s}", first, last))
        .otherwise(format_string("{%s|...|%s}", first, last))
    )
    keys = ["host", "parent", "branch"]
    branches = children.groupBy(*keys, "node").agg(name.alias("name"), *_sum_counts())
    node = _build_node(
        concat_ws("/", "parent", "name"), col("node.bad_share"), settings
    )
    edges = children.select(*keys, "segment", col("shapes").alias("child_shapes"))
    edges = lookup_join(
        edges, store(branches.select(*keys, node)), keys, key_rows="node.shapes"
    )
    join_keys = ["host", "parent", "segment"]
    joined = lookup_join(
        shapes.drop("node"), store(edges), join_keys, key_rows="child_shapes"
    )
    return joined.select("host", "shape", *_COUNT_COLUMNS, "node")


def _z_score() -> Column:
    """Return the hypergeometric z-score of a child's bad page count, given its parent's labels."""
    sample_size = col("labelled")
    total = col("node.labelled")
    bad_share = col("node.bad") / total
    variance = (
        bad_share * (1 - bad_share) * sample_size * (total - sample_size) / (total - 1)
    )
    return try_divide(col("bad") - bad_share * sample_size, sqrt(variance))


def _build_node(
    template: Column, parent_share: Column, settings: TemplateSettings
) -> Column:
    smoothed = try_divide(
        col("bad") + settings.smoothing * parent_share,
        col("labelled") + settings.smoothing,
    )
    bad_share = coalesce(smoothed, parent_share).alias("bad_share")
    return struct(template.alias("template"), bad_share, *_COUNT_COLUMNS).alias("node")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]

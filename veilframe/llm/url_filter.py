"""Classify URLs with static rules, falling back to a tree of path templates learned for each host.

A host's paths form a tree. Numbers and identifiers are first replaced with wildcards, as in ``/item/{n}.html``. Then,
level by level, sibling branches merge into ``*`` unless their labels differ significantly from those of their siblings.
A template is blocked if its bad-page rate, smoothed towards that of its host, reaches a threshold.

Every step is a DataFrame operation. Counts are partially aggregated before each shuffle and joins are salted, so the
data can be arbitrarily skewed towards one host.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import quoted
from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint

_COUNT_COLUMNS = ("labelled", "bad")
# Matches hashes and UUIDs: twelve or more hexadecimal digits and hyphens, including at least one decimal digit.
_IDENTIFIER_PATTERN = r"(?i)\b(?=[a-f-]{0,40}[0-9])[0-9a-f-]{12,}+"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|(?<=&)#?\w+;|\s+"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateScheme:
    """Parameters for learning and classifying path templates.

    A branch is not merged if it has at least ``min_labelled`` labelled pages and its G-test statistic against its
    siblings exceeds ``min_evidence``; 10.83 is the 0.1% significance level. Bad-page rates are smoothed towards the
    parent level's rate with a pseudocount of ``prior_pages``. A template is blocked if its smoothed rate (its purity)
    is at least ``block_purity``.
    """

    min_labelled: int = 3
    min_evidence: float = 10.83
    prior_pages: float = 2.0
    block_purity: float = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def is_junk_page(html: Column, min_letter_ratio: float = 0.7) -> Column:
    """Return a weak label: true if letters are under ``min_letter_ratio`` of the visible text, null for null HTML."""
    visible_text = F.regexp_replace(html, _MARKUP_PATTERN, "")
    letter_count = F.length(F.regexp_replace(visible_text, r"[^\p{L}\p{M}]+", ""))
    return letter_count < min_letter_ratio * F.greatest(
        F.length(visible_text), F.lit(1)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``rule`` and ``verdict`` for the longest rule matching ``host`` and ``path``. Block rules win ties."""
    host = F.concat(F.lit("."), "host")
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        candidates.append(
            F.when(
                is_match, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
            )
        )
    return F.coalesce(*candidates, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def _shape(path: Column) -> Column:
    """Split a path into segments, replacing identifiers and numbers with wildcards."""
    for pattern, replacement in (
        ("^/", ""),
        (_IDENTIFIER_PATTERN, "{id}"),
        ("[0-9]+", "{n}"),
    ):
        path = F.regexp_replace(path, pattern, replacement)
    return F.split(path, "/")


def _log_likelihood(bad: Column, labelled: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at their observed rate, ``bad / labelled``."""
    return sum(
        F.when(count > 0, count * F.log(count / labelled)).otherwise(0)
        for count in (bad, labelled - bad)
    )


def _totals(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Sum the count columns per key, adding ``prefix`` to their names, and include the row count as ``n``."""
    sums = [F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS]
    return checkpoint(df.groupBy(*keys).agg(*sums, F.count("*").alias("n")))


def _extend_to_next_split(leaves: DataFrame, scheme: TemplateScheme) -> DataFrame:
    """Move segments from each leaf's ``rest`` to its ``template``, up to the next level with a significant split.

    All of a template's branches merge above that level, so every level can be tested at once and deeper paths need no
    extra passes.
    """
    keys = ["host", "template"]
    segments = leaves.select(
        *keys, *_COUNT_COLUMNS, F.posexplode("rest").alias("level", "segment")
    )
    branches = _totals(segments, [*keys, "level", "segment"], "").withColumnRenamed(
        "n", "leaves"
    )
    branches = salted_join(
        branches, _totals(branches, [*keys, "level"], "all_"), [*keys, "level"]
    )
    labelled, bad, all_labelled, all_bad = map(
        F.col, ("labelled", "bad", "all_labelled", "all_bad")
    )
    split_log_likelihood = _log_likelihood(bad, labelled) + _log_likelihood(
        all_bad - bad, all_labelled - labelled
    )
    is_significant = (
        2 * (split_log_likelihood - _log_likelihood(all_bad, all_labelled))
        > scheme.min_evidence
    )
    should_split = (is_significant & (labelled >= scheme.min_labelled)).alias("stays")
    branches = checkpoint(
        branches.select(*keys, "level", "segment", "leaves", should_split)
    )

    aggs = F.expr("min(level) FILTER (WHERE stays) AS level"), F.expr(
        "sum(leaves) FILTER (WHERE level = 0) AS n"
    )
    pending = salted_join(
        leaves.filter("size(rest) > 0"),
        checkpoint(branches.groupBy(*keys).agg(*aggs)),
        keys,
    )
    pending = pending.withColumn("segment", F.get("rest", "level"))
    finished = pending.filter("segment IS NULL").withColumns(
        {
            "template": F.expr("concat(template, repeat('/*', size(rest)))"),
            "rest": F.slice("rest", 1, 0),
        }
    )
    extended = salted_join(
        pending.filter("segment IS NOT NULL"),
        branches,
        [*keys, "level", "segment"],
        size="leaves",
    )
    template = F.expr(
        "concat(template, repeat('/*', level), '/', if(stays, segment, '*'))"
    )
    extended = extended.withColumns(
        {"template": template, "rest": F.expr("slice(rest, level + 2, size(rest))")}
    )
    return checkpoint(
        leaves.filter("size(rest) = 0")
        .union(finished[leaves.columns])
        .union(extended[leaves.columns])
    )


def _learn_templates(pages: DataFrame, scheme: TemplateScheme) -> DataFrame:
    """Learn each shape's ``template`` and ``purity`` from pages with ``host``, ``shape`` and a nullable ``is_bad``."""
    counts = [
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    ]
    leaves = checkpoint(
        pages.groupBy("host", "shape")
        .agg(*counts)
        .selectExpr("*", "'' AS template", "shape AS rest")
    )
    labelled, bad = (
        total or 0 for total in leaves.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    )
    while not leaves.filter("size(rest) > 0").isEmpty():
        leaves = _extend_to_next_split(leaves, scheme)

    def smooth_rate(prefix: str, prior: Column | float) -> Column:
        return (F.col(f"{prefix}bad") + scheme.prior_pages * prior) / (
            F.col(f"{prefix}labelled") + scheme.prior_pages
        )

    templates = _totals(leaves, ["host", "template"], "").withColumnRenamed(
        "n", "leaves"
    )
    templates = salted_join(templates, _totals(templates, ["host"], "host_"), ["host"])
    purity = smooth_rate(
        "", smooth_rate("host_", bad / (labelled + scheme.prior_pages))
    )
    templates = checkpoint(
        templates.select("host", "template", "leaves", purity.alias("purity"))
    )
    scored_leaves = salted_join(leaves, templates, ["host", "template"], size="leaves")
    return checkpoint(
        scored_leaves.select("host", "shape", "pages", "template", "purity")
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    scheme: TemplateScheme = TemplateScheme(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row.

    The longest matching rule sets the verdict, ``allow`` or ``block``. If no rule matches, ``rule`` is null and the
    verdict comes from the template. Templates are learned from the rule verdicts and from ``is_bad``, a condition on
    the columns of ``pages`` that is null for unlabelled pages.

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group. Without labels all
    templates are allowed. Rows with a null or duplicate id are classified and counted normally. Other columns are
    ignored, and empty input returns no rows.
    """
    host, path = split_url(F.col(quoted(url_col)).cast("string"))
    pages = pages.select(quoted(id_col), host, path, is_bad.cast("boolean")).toDF(
        "page_id", "host", "path", "is_bad"
    )
    pages = pages.withColumns(
        {"ruled": _match_longest_rule(rules), "shape": _shape(F.col("path"))}
    )
    pages = checkpoint(
        pages.withColumn(
            "is_bad", F.coalesce(F.col("ruled.verdict") == "block", "is_bad")
        )
    )
    scored_pages = salted_join(
        pages, _learn_templates(pages, scheme), ["host", "shape"], size="pages"
    )
    template_verdict = F.when(
        F.col("purity") >= scheme.block_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("ruled.verdict", template_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "ruled.rule", verdict, "template", "purity"
    )

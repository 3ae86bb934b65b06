"""Filter URLs with hand-written rules, falling back to a learned tree of path templates.

Each host's paths form a tree, which is generalised from the root down:

- Numbers and ids become ``{n}`` and ``{id}``, and many rare siblings collapse into one ``*``.
- Siblings with statistically similar bad-page rates merge into ``{first..last}``, so their
  subtrees pool their label counts.

A leaf is a template such as ``/{de..fr}/tag/*``. It is rejected if its bad-page rate, smoothed
toward the host's rate, reaches a threshold. The tree is built from counts per distinct normalised
path using only aggregations and salted joins, so a very large host does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from musterbook.llm.frames import ascii_lower, with_group_aggregates
from musterbook.operators.joins import lookup_join
from musterbook.operators.rows import union_by_name
from musterbook.workspace import scratch_space, store_sized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
_BRANCH_KEY = ("host", "template", "segment")
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_RARE, _UNPROVEN = -1, -2


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for generalising paths and classifying templates.

    The tree has ``levels`` levels; the last treats the remainder of a deeper path as one segment.
    A segment with fewer than ``min_urls`` URLs is rare, and ``min_variety`` or more rare siblings
    collapse into a wildcard. Siblings with at least ``min_labels`` labels are split into ``bands``
    buckets by bad-page rate, and merge if within ``max_deviation`` standard errors of their
    bucket's rate. The host's rate is a prior weighted as ``smoothing`` extra labels per template.
    A template is rejected if it has at least ``min_labels`` labels and a smoothed rate of at least
    ``min_purity``.
    """

    levels: int = 8
    min_urls: int = 5
    min_variety: int = 8
    min_labels: int = 5
    bands: int = 3
    max_deviation: float = 1.96
    smoothing: float = 4.0
    min_purity: float = 0.8


def looks_like_junk(html: Column, max_symbol_ratio: float = 0.15) -> Column:
    """Return a weak label: whether too much of a page's text is neither letters nor whitespace.

    The label is null if the page is null or has no text.
    """
    text = regexp_replace(html, _MARKUP_PATTERN, "")
    non_symbol_count = length(regexp_replace(text, r"[^\p{L}\p{M}\s]+", ""))
    return try_divide(non_symbol_count, length(text)) < 1 - max_symbol_ratio


def normalise_path(path: Column) -> Column:
    """Replace ids and numbers, the inherently variable parts of a path, with placeholders."""
    return regexp_replace(
        regexp_replace(path, _LONG_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return (name, verdict) of the longest matching rule, breaking ties by input order."""
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _generalise_segments(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``segment`` under a (host, template) node to its name in the generalised tree."""
    bad_rate = try_divide("bad", "labelled")
    bucket = (
        when(col("urls") < settings.min_urls, _RARE)
        .when(col("labelled") < settings.min_labels, _UNPROVEN)
        .otherwise(least(floor(bad_rate * settings.bands), lit(settings.bands - 1)))
    )
    branches = paths.groupBy(*_BRANCH_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    with_bucket_stats = with_group_aggregates(
        store_sized(branches.withColumn("kind", bucket)),
        ["host", "template", "kind"],
        siblings=count("*"),
        first=F.min("segment"),
        last=F.max("segment"),
        pool=try_divide(F.sum("bad"), F.sum("labelled")),
    )
    variance = try_divide(col("pool") * (1 - col("pool")), "labelled")
    is_similar = F.abs(bad_rate - col("pool")) <= settings.max_deviation * sqrt(
        variance
    )
    name = (
        when((col("kind") == _RARE) & (col("siblings") >= settings.min_variety), "*")
        .when(
            (col("kind") >= 0) & (col("siblings") > 1) & is_similar,
            format_string("{%s..%s}", "first", "last"),
        )
        .otherwise(col("segment"))
    )
    return store_sized(with_bucket_stats.select(*_BRANCH_KEY, name.alias("name")))


def _build_template_tree(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a ``template`` to each normalised path, building all hosts' trees level by level."""
    segments = split("shape", "/", settings.levels + 1)
    max_depth = paths.select(F.max(size(segments))).first()[0] or 0
    paths = paths.withColumn("template", lit(""))
    finished = []
    for level in range(1, max_depth):
        segment = get(segments, level)
        finished.append(paths.filter(segment.isNull()))
        remaining = paths.filter(segment.isNotNull()).withColumn("segment", segment)
        generalised = lookup_join(
            remaining, _generalise_segments(remaining, settings), _BRANCH_KEY
        )
        extended = generalised.withColumn(
            "template", concat_ws("/", "template", "name")
        )
        paths = store_sized(extended.drop("segment", "name"))
    return union_by_name([*finished, paths])


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from (host, path, bad) rows, where a null ``bad`` means unlabelled.

    Returns one row per host and normalised path (see :func:`normalise_path`) with its ``template``,
    that template's number of ``labels`` and ``purity`` (smoothed bad-page rate), and whether it is
    ``rejected``.
    """
    path_counts = urls.groupBy("host", normalise_path(col("path")).alias("shape")).agg(
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    with scratch_space(urls.sparkSession) as persist_result:
        leaves = _build_template_tree(store_sized(path_counts), settings)
        templates = leaves.groupBy("host", "template").agg(
            F.sum("labelled").alias("labels"), F.sum("bad").alias("bad")
        )
        host_bad_rate = (F.sum("bad") + 1) / (F.sum("labels") + 2)
        prior = settings.smoothing * col("host_share")
        purity = try_divide(col("bad") + prior, col("labels") + settings.smoothing)
        is_rejected = (col("labels") >= settings.min_labels) & (
            purity >= settings.min_purity
        )
        scored = with_group_aggregates(
            store_sized(templates), ["host"], host_share=host_bad_rate
        ).select(
            "host",
            "template",
            "labels",
            purity.alias("purity"),
            is_rejected.alias("rejected"),
        )
        path_templates = leaves.select("host", "shape", "template")
        return persist_result(
            lookup_join(path_templates, store_sized(scored), ["host", "template"])
        )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each (page_id, url) row as allowed or blocked.

    Returns page_id, host, path, rule, verdict, template and purity.

    ``is_bad`` is true for unwanted rows, false for wanted rows and null for unlabelled rows. The
    longest matching rule sets the verdict and overrides the row's label. Rows that match no rule
    are blocked if their template is rejected.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Duplicate
    rows and null ids are classified and counted like any other, other columns are ignored, and
    empty input produces an empty result.
    """
    url = coalesce("url", lit(""))
    rule = _match_longest_rule(rules, col("host"), col("path"))
    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        is_bad.cast("boolean").alias("bad"),
    )
    labelled = urls.withColumn("bad", coalesce(rule["verdict"] == BLOCK, "bad"))
    normalised = urls.drop("bad").withColumn("shape", normalise_path(col("path")))
    learned_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    return lookup_join(
        normalised, learn_templates(labelled, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], learned_verdict).alias("verdict"),
        "template",
        "purity",
    )

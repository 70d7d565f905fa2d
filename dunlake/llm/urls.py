"""URL filtering by explicit rules and, where none fits, by a tree of path templates learned from labelled pages.

Each host's paths form a tree with a level per segment. Segments that vary from page to page become wildcards.
Sibling branches whose labels tell the same story are merged, which pools their evidence. A template, the way from
the root to where a path ends, is rejected if its smoothed share of bad labels is high.

All of it is built-in SQL. Pages are first reduced to counts per host and shape of path, and all levels are handled
at once, so neither a large host nor a deep path adds a pass.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlake.llm.batches import column, columns_except
from dunlake.operators.frames import select_without_pushdown
from dunlake.operators.joins import lookup_join
from dunlake.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"\b\p{XDigit}{8}[\p{XDigit}-]{8,}+\b"
_RESULT_COLUMNS = ["host", "path", "rule", "verdict", "template", "purity"]


class Rule(NamedTuple):
    """A ``verdict`` for the paths that start with ``path``, on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """How the tree is grown and judged.

    A segment is a wildcard if fewer than ``min_pages`` of its host's pages have it at that depth. Siblings with at
    least ``min_labels`` are put in ``bands`` by their share of bad labels, and merge with their band unless they are
    ``max_z`` standard errors away from it. A template's share is smoothed with ``prior_weight`` labels like those
    of its host; it is rejected from ``reject_purity`` on, if it has ``min_labels`` of its own.
    """

    min_pages: int = 3
    min_labels: int = 2
    bands: int = 4
    max_z: float = 2.0
    prior_weight: float = 2.0
    reject_purity: float = 0.8


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_urls(pages: DataFrame, url_column: str, *others: Column) -> DataFrame:
    """``host``, ``path`` and the path's ``shape``, in which ids and numbers are wildcards."""
    url = F.coalesce(column(url_column).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    parts = select_without_pushdown(
        pages, _lower_ascii(host).alias("host"), path.alias("path"), *others
    )
    return parts.withColumn("shape", shape)


def _route_key() -> Column:
    """A short key for a host and shape, to stand in for them in the rows of each level."""
    return F.unhex(F.substring(F.sha2(F.concat("host", "shape"), 256), 1, 32)).alias(
        "route"
    )


def _label_sums(prefix: str = "n") -> list[Column]:
    return [F.sum(f"n_{name}").alias(f"{prefix}_{name}") for name in ("labels", "bad")]


def _generalise_path_segments(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    """A row per route and ``depth``, with its ``segment`` or a wildcard, and the node it hangs from as ``parent``."""
    segments = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    steps = (
        routes.select("*", segments)
        .withColumn("site", F.xxhash64("host"))
        .drop("host", "shape")
    )
    place = ["site", "depth", "segment"]
    fixed = (
        steps.groupBy(*place)
        .agg(F.sum("n_pages").alias("support"))
        .filter(F.col("support") >= settings.min_pages)
    )
    is_variable = F.col("support").isNull() & (F.col("segment") != "")
    steps = lookup_join(steps, fixed, place).withColumn(
        "segment", F.when(is_variable, "*").otherwise(F.col("segment"))
    )
    above = (
        Window.partitionBy("route")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent = F.coalesce(F.bit_xor(F.xxhash64(*place)).over(above), "site").alias(
        "parent"
    )
    return steps.select("route", "depth", parent, "segment", "n_labels", "n_bad")


def _merge_sibling_branches(steps: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each branch that merges with siblings, the name that they share, such as ``{75% bad}``."""
    branches = (
        steps.groupBy("parent", "segment")
        .agg(*_label_sums())
        .filter(F.col("n_labels") >= settings.min_labels)
    )
    branches = branches.withColumn(
        "band", F.round(settings.bands * F.try_divide("n_bad", "n_labels")).cast("int")
    )
    bands = branches.groupBy("parent", "band").agg(
        F.count("*").alias("n_branches"), *_label_sums("band")
    )
    pooled = F.col("band_bad") / F.col("band_labels")
    expected = F.col("n_labels") * pooled
    is_alike = F.pow(F.col("n_bad") - expected, 2) <= settings.max_z**2 * expected * (
        1 - pooled
    )
    name = F.format_string(
        "{%d%% bad}", (100 * F.col("band") / settings.bands).cast("int")
    ).alias("merged")
    alike = lookup_join(
        branches, bands.filter("n_branches > 1"), ["parent", "band"], "inner"
    ).filter(is_alike)
    return alike.select("parent", "segment", name)


def _classify_routes(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` of each route, that template's ``purity``, and whether it ``is_rejected``."""
    steps = materialize(_generalise_path_segments(routes, settings))
    named = lookup_join(
        steps, _merge_sibling_branches(steps, settings), ["parent", "segment"]
    )
    parts = F.sort_array(
        F.collect_list(F.struct("depth", F.coalesce("merged", "segment").alias("name")))
    )
    templates = named.groupBy("route").agg(
        F.array_join(parts["name"], "/").alias("template")
    )
    routes = materialize(routes.drop("shape").join(templates, "route"))

    leaves = routes.groupBy("host", "template").agg(*_label_sums())
    hosts = routes.groupBy("host").agg(*_label_sums("host"))
    prior = (F.col("host_bad") + 1) / (F.col("host_labels") + 2)
    purity = (F.col("n_bad") + settings.prior_weight * prior) / (
        F.col("n_labels") + settings.prior_weight
    )
    is_rejected = (purity >= settings.reject_purity) & (
        F.col("n_labels") >= settings.min_labels
    )
    judged = lookup_join(leaves, hosts, "host").withColumns(
        {"purity": purity, "is_rejected": is_rejected}
    )
    judged = judged.select("host", "template", "purity", "is_rejected")
    return lookup_join(
        routes.select("route", "host", "template"), judged, ["host", "template"]
    ).drop("host")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """The ``name`` and ``verdict`` of the longest rule that fits ``host`` and ``path``; null if none does."""
    choice = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} neither allows nor blocks")
        host = _lower_ascii(F.lit(rule.host))
        on_host = (F.col("host") == host) | F.col("host").endswith(
            F.concat(F.lit("."), host)
        )
        outcome = F.struct(
            F.concat(host, F.lit(rule.path)).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        choice = choice.when(on_host & F.col("path").startswith(rule.path), outcome)
    return choice


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    url_column: str = "url",
) -> DataFrame:
    """Allow or block each page. ``is_bad`` is its label, and null for the many pages that have none.

    These columns are added, in place of any of the same name: ``host`` (after the first ``://``, A-Z in lower case),
    ``path`` (without query and fragment), the ``rule`` that fits, if any, the ``verdict``, and the page's
    ``template`` with its ``purity``. The longest rule wins; a tie goes to the longer host, then to blocking. A URL
    that is null or has no ``://`` has an empty host and path. Without rule or evidence a page is allowed. Paths of
    any depth are read whole. Every row comes back, and a repeated row counts each time.
    """
    labelled = _split_urls(pages, url_column, is_bad.cast("boolean").alias("is_bad"))
    routes = labelled.groupBy("host", "shape").agg(
        F.count("*").alias("n_pages"),
        F.count("is_bad").alias("n_labels"),
        F.count_if("is_bad").alias("n_bad"),
    )
    judged = _classify_routes(materialize(routes.select(_route_key(), "*")), settings)

    urls = _split_urls(
        pages,
        url_column,
        F.struct(*columns_except(pages, *_RESULT_COLUMNS)).alias("others"),
    )
    urls = lookup_join(
        urls.select(
            "others",
            "host",
            "path",
            _route_key(),
            _match_longest_rule(rules).alias("fit"),
        ),
        judged,
        "route",
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("is_rejected"), BLOCK).otherwise(ALLOW)
    )
    return urls.withColumns({"rule": F.col("fit.name"), "verdict": verdict}).select(
        "others.*", *_RESULT_COLUMNS
    )

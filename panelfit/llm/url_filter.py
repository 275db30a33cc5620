"""URL filtering with explicit rules and a trie of path templates, using only DataFrame operations.

Each host has a trie with one level per path segment. Variable segments become wildcards: numbers and IDs are detected
by pattern, and other segments by low frequency at their depth. A branch whose bad-URL rate does not differ
significantly from its parent's is merged into the parent's wildcard branch. A template's *purity* is its bad-URL rate,
smoothed towards its parent's, so that a template with few labels mostly inherits its parent's verdict.

URLs are aggregated to counts before any shuffle and tries are stored as one row per node, so no task has to hold an
entire host in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.llm.text import ascii_lower, sorted_array_contains, let, coalesce_empty
from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_ID_OR_NUMBER_PATTERN = r"\b(?=[a-fA-F-]{0,63}+[0-9])[0-9a-fA-F-]{16,}\b|[0-9]+"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning URL templates.

    A segment becomes a wildcard if it occurs at its depth in fewer than ``min_urls`` of a host's URLs. A branch is kept
    separate if it differs from its parent by at least ``min_z`` standard errors. ``smoothing`` is the pseudo-count
    given to the parent's purity, and ``prior`` is used as the parent purity at the root. Templates with a purity of at
    least ``max_purity`` are blocked."""

    min_urls: int = 3
    min_z: float = 2.0
    smoothing: float = 4.0
    prior: float = 0.2
    max_purity: float = 0.8


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``rule_verdict`` (both null if none matches).

    Ties go to the rule with the longer host, then to block rules. The host is parsed after the first ``://`` and
    ASCII-lowercased. A URL that is null or has no ``://`` gets an empty host and path.
    """
    host, path = (
        F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rules_array = F.array(
        *(
            F.struct(*map(F.lit, (rule.host.lower(), rule.path, rule.verdict)))
            for rule in sorted_rules
        )
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.col("host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    best_match = F.get(
        F.filter(
            rules_array.cast("array<struct<host string, path string, verdict string>>"),
            matches_url,
        ),
        0,
    )
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    return parsed_df.withColumns(
        {
            "rule": F.concat(best_match["host"], best_match["path"]),
            "rule_verdict": best_match["verdict"],
        }
    )


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and normalised path (``shape``) in ``pages``.

    ``is_bad`` is true, false, or null for an unlabelled page. Duplicate rows all count. Paths may have any depth.
    """
    count_exprs = [
        F.count("*").alias("urls"),
        F.count(is_bad).alias("labelled"),
        F.count_if(is_bad).alias("bad"),
    ]
    path_counts_df = pages.groupBy(
        "host", _normalize_path(F.col("path")).alias("shape")
    ).agg(*count_exprs)
    path_counts_df = checkpoint(
        path_counts_df.withColumn("id", F.monotonically_increasing_id())
    )
    # The empty segment before a path's first slash represents the host, which is the root of the trie.
    paths_df = path_counts_df.select(
        "id", "host", "urls", "labelled", "bad", F.split("shape", "/").alias("segments")
    )
    paths_df = checkpoint(_generalise_rare_segments(paths_df, settings))
    paths_df = checkpoint(_merge_similar_branches(paths_df, settings))
    return path_counts_df.join(_smoothed_purity(paths_df, settings), "id").select(
        "host", "shape", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str | None = None,
    settings: TemplateSettings = TemplateSettings(),
    url: str = "url",
) -> DataFrame:
    """Add the columns of :func:`apply_rules`, plus ``template``, ``purity`` and ``verdict``, to every row.

    A matching rule's verdict takes precedence over the template's. Templates are learned from the ``label`` column
    (true or 1 for a page to block), falling back to rule verdicts where it is null or not given. Hosts with no labels
    are allowed, and unparseable URLs are treated as one host. Identical URLs get the same verdict.
    """
    is_bad = named(label).cast("boolean") if label else F.lit(None).cast("boolean")
    train_df = apply_rules(
        pages.select(named(url).alias("url"), is_bad.alias("given")), rules
    )
    templates_df = learn_templates(
        train_df, F.coalesce("given", F.col("rule_verdict") == BLOCK), settings
    )

    parsed_df = apply_rules(
        pages.select(
            named(url).alias("url"), F.struct(*map(named, pages.columns)).alias("row")
        ),
        rules,
    )
    # Use a single join key, so that only a hot path is salted rather than every path on its host.
    join_key = F.concat("host", _normalize_path(F.col("path")))
    parsed_df = parsed_df.withColumns(
        {"site": join_key, "spread": F.xxhash64(F.col("row").cast("string"))}
    )
    lookup_df = checkpoint(
        templates_df.select(
            F.concat("host", "shape").alias("site"), "template", "purity"
        )
    )
    joined_df = lookup_join(parsed_df, lookup_df, ["site"], ["spread"], "left")
    verdict = F.coalesce(
        "rule_verdict",
        F.when(F.col("purity") >= settings.max_purity, BLOCK),
        F.lit(ALLOW),
    )
    added_cols = [
        "host",
        "path",
        "rule",
        "rule_verdict",
        "template",
        "purity",
        "verdict",
    ]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return joined_df.withColumn("verdict", verdict).select(
        *passthrough_cols, *added_cols
    )


def _normalize_path(path: Column) -> Column:
    """Strip trailing slashes and replace each number and long hexadecimal ID with a wildcard."""
    return F.regexp_replace(
        F.rtrim(path, F.lit("/")), _LONG_ID_OR_NUMBER_PATTERN, WILDCARD
    )


def _generalise_rare_segments(
    paths_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    hashed_df = paths_df.withColumn("host", F.xxhash64("host"))
    segments_df = hashed_df.select(
        "id", "host", "urls", F.posexplode("segments").alias("depth", "segment")
    )
    segments_df = segments_df.select(
        "id", "depth", "urls", F.xxhash64("host", "depth", "segment").alias("step")
    )
    rare_df = checkpoint(
        segments_df.groupBy("step")
        .agg(F.sum("urls").alias("total"))
        .where(F.col("total") < settings.min_urls)
    )
    return _replace_with_wildcards(
        paths_df, lookup_join(segments_df, rare_df, ["step"], ["id"])
    )


def _merge_similar_branches(
    paths_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Wildcard the branches whose bad-URL rate does not differ from their parent's under a hypergeometric z-test."""
    path_nodes_df, nodes_df = _build_path_trie(paths_df)
    parents_df = nodes_df.select("node", "urls", "labelled", "bad").toDF(
        "parent", "all_urls", "all_labelled", "all_bad"
    )
    labelled = F.col("labelled")
    parent_labelled = F.col("all_labelled")
    parent_rate = F.try_divide("all_bad", parent_labelled)
    variance = (
        labelled
        * parent_rate
        * (1 - parent_rate)
        * F.try_divide(parent_labelled - labelled, parent_labelled - 1)
    )
    z = F.coalesce(
        F.try_divide(F.abs(F.col("bad") - labelled * parent_rate), F.sqrt(variance)),
        F.lit(0.0),
    )
    has_siblings = F.col("urls") < F.col("all_urls")
    similar_df = lookup_join(nodes_df, parents_df, ["parent"], ["node"]).where(
        has_siblings & (z < settings.min_z)
    )
    return _replace_with_wildcards(
        paths_df,
        lookup_join(
            path_nodes_df, checkpoint(similar_df.select("node")), ["node"], ["id"]
        ),
    )


def _smoothed_purity(paths_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    path_nodes_df, nodes_df = _build_path_trie(paths_df)
    node_counts_df = lookup_join(
        path_nodes_df.select("id", "node"),
        nodes_df.select("node", "labelled", "bad"),
        ["node"],
        ["id"],
    )
    # A node with the same label counts as its parent adds no evidence, so equal counts are deduplicated.
    path_stats_df = node_counts_df.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("labelled", "bad")), False).alias("nodes")
    )
    purity = F.aggregate(
        "nodes",
        F.lit(float(settings.prior)),
        lambda parent_purity, node: (node["bad"] + settings.smoothing * parent_purity)
        / (node["labelled"] + settings.smoothing),
    )
    template = F.concat("host", F.array_join("segments", "/"))
    return paths_df.join(path_stats_df, "id").select(
        "id", template.alias("template"), purity.alias("purity")
    )


def _build_path_trie(paths_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each path's ``node`` at each ``depth``, and a node table with each node's ``parent`` and total counts."""

    def build_edges(node_ids: Column) -> Column:
        return F.transform(
            "segments",
            lambda _, i: F.struct(
                node_ids[i].alias("parent"), node_ids[i + 1].alias("node")
            ),
        )

    count_cols = ["urls", "labelled", "bad"]
    hashes = F.transform("segments", lambda segment, depth: F.xxhash64(depth, segment))
    edges = let(_prefix_xor(F.array_prepend(hashes, F.xxhash64("host"))), build_edges)
    path_nodes_df = paths_df.select(
        "id", *count_cols, F.posexplode(edges).alias("depth", "edge")
    )
    path_nodes_df = path_nodes_df.select("id", *count_cols, "depth", "edge.*")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return path_nodes_df, checkpoint(
        path_nodes_df.groupBy("node").agg(F.min("parent").alias("parent"), *sum_exprs)
    )


def _prefix_xor(hashes: Column) -> Column:
    """Hash every prefix with a cumulative XOR. The stride doubles each pass, so even crawler traps need few passes."""

    def scan_step(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(2, pass_index).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(x.bitwiseXOR(F.get(acc, i - stride)), x)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(hashes)).cast("int")), hashes, scan_step
    )


def _replace_with_wildcards(paths_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Replace the segment at each (``id``, ``depth``) in ``targets_df`` with a wildcard, except for the root."""
    depths_df = (
        targets_df.where(F.col("depth") > 0)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("depth")).alias("depths"))
    )
    segments = F.transform(
        "segments",
        lambda segment, depth: F.when(
            sorted_array_contains(F.col("depths"), depth), WILDCARD
        ).otherwise(segment),
    )
    return (
        paths_df.join(depths_df, "id", "left")
        .withColumn("segments", segments)
        .drop("depths")
    )

"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of each host are merged so that branches with the same path become one node. Template nodes have low
entropy across pages, in both presentation (the sequence of child elements) and content (the text blocks), while
articles vary. Branches that are far less important than a page's main branch are then pruned.

Entropy cannot distinguish reader comments from an article, detects rotating ads only on hosts with many pages, and
gives no signal for single-page hosts. A branch's importance is therefore also weighted by a prior from its markup:
its link density, and whether it is marked as boilerplate (page furniture).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatledger.llm.arrays import iter_chunks
from heatledger.llm.columns import bind_once
from heatledger.llm.outline import CONTAINER_TAGS, Element, Outline
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]*+)"
_OUTLINE_SCHEMA = """
    branches array<struct<node: bigint, chars: bigint, prior: double>>,
    blocks array<struct<branch: int, text: string>>,
    features array<struct<node: bigint, is_style: boolean, feature: bigint, weight: bigint>>"""
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning branches whose importance is below ``threshold`` times that of the page's main branch.

    ``presentation_share`` is the fraction of a node's importance that comes from presentation rather than content.
    Text found on ``template_pages`` pages of a host scores as low as text found on all, which catches rotating ads.
    ``furniture_weight`` scales the importance of marked boilerplate; at 1, tag and class name hints are ignored.
    """

    threshold: float = 0.5
    presentation_share: float = 0.2
    template_pages: int = 5
    furniture_weight: float = 0.0


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with blocks joined by a space.

    Null or empty HTML yields empty text. Pages without a host are scored on markup alone. Duplicate rows count as
    separate pages and get the same text. A page's main branch is retained no matter how often it repeats, as are
    branches that tie with it. Null ids are passed through, there is no limit on page length or nesting depth, and
    empty input returns no rows.
    """
    host = regexp_extract(lower(trim("url")), _HOST_PATTERN, 1)
    pages_with_host = pages.select("page_id", "url", host.alias("host"), "html")
    schema = StructType(
        [*pages_with_host.schema[:3], *StructType.fromDDL(_OUTLINE_SCHEMA)]
    )
    parse_pages = partial(
        _parse_page_batches,
        schema=to_arrow_schema(schema),
        furniture_weight=config.furniture_weight,
    )
    outlines = materialize(
        pages_with_host.mapInArrow(parse_pages, schema), {"compression": "zstd"}
    )

    # Pages with the same branches share a layout, so the lookup table joined back is far smaller than the pages.
    outlines = outlines.withColumn("layout", xxhash64("branches.node"))
    layout_nodes = outlines.select(
        "layout", posexplode("branches.node").alias("place", "node")
    ).distinct()
    tree = build_style_tree(outlines.where(col("host") != ""), config)
    indexed_importance = struct(
        "place", coalesce("importance", lit(1.0)).alias("importance")
    )
    layouts = layout_nodes.join(as_skew_join_lookup(tree), "node", "left").groupBy(
        "layout"
    )
    layouts = materialize(
        layouts.agg(
            sort_array(collect_list(indexed_importance))["importance"].alias(
                "importances"
            )
        )
    )
    return outlines.join(layouts, "layout").select(
        "page_id", "url", _main_text(config.threshold).alias("text")
    )


def build_style_tree(outlines: DataFrame, config: PruningConfig) -> DataFrame:
    """Compute the ``importance`` of each ``node``, from 0 (identical on all its pages) to 1 (different on each)."""
    features = outlines.select(inline("features")).groupBy(
        "node", "is_style", "feature"
    )
    feature_counts = features.agg(
        F.count("*").alias("pages"), F.sum("weight").alias("weight")
    )
    n_pages = F.sum(when(col("is_style"), col("pages")))

    def entropy(condition: Column, max_pages: int | None = None) -> Column:
        """Compute entropy with the page count as log base: a feature on k of m pages scores 1 - log(k) / log(m)."""
        weight = when(condition, col("weight"))
        log_k, log_m = (
            log(least(count, lit(max_pages))) for count in (col("pages"), n_pages)
        )
        return coalesce(
            1 - try_divide(F.sum(weight * log_k), F.sum(weight) * log_m), lit(1.0)
        )

    presentation = entropy(col("is_style"))
    content = entropy(~col("is_style"), config.template_pages)
    combined_entropy = (
        config.presentation_share * presentation
        + (1 - config.presentation_share) * content
    )
    # Smooth with a pseudocount of 0.5 distinct pages so that importance stays above zero for nodes with few pages.
    importance = F.round((combined_entropy * n_pages + 0.5) / (n_pages + 0.5), 9)
    return feature_counts.groupBy("node").agg(importance.alias("importance"))


def _main_text(threshold: float) -> Column:
    """Concatenate the blocks of branches with a positive score of at least ``threshold`` times the main branch's.

    The main branch is the one with the highest score-weighted character count.
    """

    def prune(scores: Column) -> Column:
        rank_keys = zip_with(
            "branches",
            scores,
            lambda branch, score: array(branch["chars"] * score, score),
        )

        def filter_blocks(min_score: Column) -> Column:
            keep_mask = transform(
                scores, lambda score: (score > 0) & (score >= min_score)
            )
            return bind_once(
                keep_mask,
                lambda mask: F.filter("blocks", lambda block: mask[block["branch"]]),
            )

        return array_join(
            bind_once(threshold * array_max(rank_keys)[1], filter_blocks)["text"], " "
        )

    return bind_once(
        zip_with(
            "branches",
            "importances",
            lambda branch, importance: branch["prior"] * importance,
        ),
        prune,
    )


@dataclass
class _Branch:
    """A container element on one page, with statistics for its text, excluding nested branches."""

    place: int
    node: int
    weight: float
    chars: int = 0
    link_chars: int = 0
    labels_below: Counter = field(default_factory=Counter)

    def describe(self) -> tuple[int, int, float]:
        return (
            self.node,
            self.chars,
            self.weight * (1 - self.link_chars / max(self.chars, 1)),
        )


def _parse_page_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, furniture_weight: float
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        pages = zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
        parsed = [
            _extract_page_features(host or "", Outline(html or ""), furniture_weight)
            for host, html in pages
        ]
        yield from pa.table(
            [*chunk.columns[:3], *map(list, zip(*parsed))], schema
        ).to_batches()


def _extract_page_features(
    host: str, outline: Outline, furniture_weight: float
) -> tuple[list, list, list]:
    """Return a page's branches, its text blocks, and the features it contributes to its host's style tree."""
    root = outline.elements[0]
    wrappers = _find_content_wrappers(outline)
    branches = [_Branch(0, _hash(host), 1.0)]
    branch_by_element = {root: branches[0]}
    features = {(branches[0].node, True, _hash(" ".join(root.children))): 1}
    for element in outline.elements[1:]:
        branch = parent_branch = branch_by_element[element.parent]
        if (
            element.tag in CONTAINER_TAGS
            or element.is_furniture
            or element.tag == "td"
            and element.children
        ):
            parent_branch.labels_below[element.label] += 1
            node = _hash(
                f"{element.label} {parent_branch.labels_below[element.label]}",
                parent_branch.node,
            )
            is_boilerplate = element.is_furniture and element not in wrappers
            branch = _Branch(
                len(branches),
                node,
                furniture_weight if is_boilerplate else parent_branch.weight,
            )
            branches.append(branch)
            features[node, True, _hash(" ".join(element.children))] = 1
        branch_by_element[element] = branch

    blocks = []
    for element, text, link_chars in outline.blocks:
        branch = branch_by_element[element]
        branch.chars += len(text)
        branch.link_chars += link_chars
        blocks.append((branch.place, text))
        # Strip digits so that template lines differing only in dates or counters get the same hash.
        features[
            branch.node, False, _hash(text.encode().translate(None, b"0123456789"))
        ] = len(text)
    return (
        [branch.describe() for branch in branches],
        blocks,
        [(*key, weight) for key, weight in features.items()],
    )


def _find_content_wrappers(outline: Outline) -> set[Element]:
    """Find the ancestors of ``main`` or of the headline that wrap the article, regardless of their class names."""
    char_counts = Counter()
    for block in outline.blocks:
        char_counts[block.element] += len(block.text)
    half_total = char_counts.total() / 2
    ancestors = {"main": set(), "h1": set()}
    for element in reversed(outline.elements[1:]):
        char_counts[element.parent] += char_counts[element]
        for tag, tag_ancestors in ancestors.items():
            if element.tag == tag or element in tag_ancestors:
                tag_ancestors.add(element.parent)
    return ancestors["main"] | {
        el
        for el in ancestors["h1"]
        if el.tag == "article" or char_counts[el] > half_total
    }


def _hash(text: str | bytes, seed: int = 0) -> int:
    return (
        xxhash.xxh3_64_intdigest(text.encode() if isinstance(text, str) else text, seed)
        >> 1
    )

"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a host. Tokens generated by the same part of a template
share a vector, whereas content tokens rarely do. An equivalence class is valid if its tokens always appear in the same
order and it is fully contained in one gap of its enclosing class. The nested valid classes form the template, and
their gaps are the content slots.

Pages containing a class that is rare on their host, or that does not match the host's template, are split into a
separate layout. Inference is repeated on each layout as if it were its own host, until no such classes remain. A layout
is identified by its path of marker elements (the elements that caused each split), outermost first.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.corpus import HASHED_ROW_BYTES
from riskloom.llm.page_outline import PageOutline
from riskloom.llm.slices import as_strings, map_column
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import top_n_per_group
from riskloom.runtime import materialize

# Minimum number of pages a class must occur on.
MIN_PAGES = 2
# Text inside the article is dropped as template text only if it occurs on at least this many pages.
SUFFICIENT_PAGES = 5
# A class that occurs on less than this fraction of a layout's pages defines a sublayout. This bounds each template at
# 20 times the token count of its average page, regardless of the number of pages.
MIN_PAGE_SHARE = 0.05
# A class must be ordered and properly nested on at least this fraction of its pages, tolerating a few malformed ones.
MIN_VALID_SHARE = 0.9

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_BYTES_PER_TOKEN = 64
_ROOT_LAYOUT_SQL = "CAST(array() AS array<struct<weight: long, token: long>>)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of ``url``, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit("")).alias("host")


@dataclass(slots=True)
class _Occurrence:
    number: int
    n_seen: int = 0


def match_nested_classes(
    tokens: Sequence[int], classes: Sequence[Sequence[int]]
) -> dict[int, tuple[int, int] | None]:
    """Match a page's tokens against ``classes``, each an ordered list of tokens.

    Returns a dict keyed by the index of each class that is ordered and properly nested on this page. The value is the
    (parent class index, gap index) of its first occurrence, or None at the top level. If two classes overlap, the later
    one is invalid.
    """
    positions = {
        token: (class_idx, pos)
        for class_idx, members in enumerate(classes)
        for pos, token in enumerate(members)
    }
    parents = {}
    invalid = set()
    stack = []
    open_classes = set()
    for class_idx, pos in filter(None, map(positions.get, tokens)):
        if class_idx not in open_classes:
            parents.setdefault(
                class_idx, (stack[-1].number, stack[-1].n_seen - 1) if stack else None
            )
            stack.append(_Occurrence(class_idx))
            open_classes.add(class_idx)
        while stack[-1].number != class_idx:
            open_classes.remove(stack[-1].number)
            invalid.add(stack.pop().number)
        if stack[-1].n_seen != pos:
            invalid.add(class_idx)
        stack[-1].n_seen += 1
        if stack[-1].n_seen == len(classes[class_idx]):
            open_classes.remove(stack.pop().number)
    return {
        idx: parent
        for idx, parent in parents.items()
        if idx not in invalid and idx not in open_classes
    }


def _with_layout_id(df: DataFrame) -> DataFrame:
    return df.withColumn("layout_id", xxhash64("host", "layout"))


def _estimate_layout_bytes(df: DataFrame) -> int:
    row_bytes = (
        2 * octet_length("host") + size("layout") * _BYTES_PER_TOKEN + HASHED_ROW_BYTES
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _join_layout_classes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each page to its layout's ``classes``. Broadcast them if they fit; otherwise salt the skewed layouts."""
    class_struct = struct("depth", "class_id", "n_pages", "tokens", "prose")
    by_layout = (
        _with_layout_id(classes)
        .groupBy("layout_id")
        .agg(sort_array(collect_list(class_struct)).alias("classes"))
    )
    n_bytes = classes.agg(
        F.sum(size("tokens") * _BYTES_PER_TOKEN + octet_length("host"))
    ).first()[0]
    return lookup_join(
        _with_layout_id(pages), materialize(by_layout), "layout_id", n_bytes or 0
    ).drop("layout_id")


def _match_child_layouts(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return (host, page, layout) for each direct child of a page's layout whose marker is in its ``elements``."""
    parent_layout = F.slice("layout", 1, size("layout") - 1)
    token = element_at("layout", -1)["token"]
    layout_markers = layouts.select(
        xxhash64("host", parent_layout, token).alias("mark"), "layout"
    )
    elements = pages.select(
        "host", "layout", "page", explode("elements").alias("token")
    )
    page_markers = elements.select(
        "host", "page", xxhash64("host", "layout", "token").alias("mark")
    )
    return (
        lookup_join(
            page_markers, layout_markers, "mark", _estimate_layout_bytes(layouts)
        )
        .filter("layout IS NOT NULL")
        .drop("mark")
    )


def _select_best_layout(matches: DataFrame) -> DataFrame:
    """Select each page's layout with the highest marker weights, preferring the deeper of two nested layouts."""
    return matches.groupBy("host", "page").agg(F.max("layout").alias("layout"))


def _with_layout(
    pages: DataFrame, layouts: DataFrame, depth: int, hints: bool
) -> DataFrame:
    """Add each page's most specific ``layout``. Only pages whose host appears in ``layouts`` are parsed."""

    def extract_element_tokens(htmls: pa.Array) -> list:
        return [
            [
                sorted({element.token for element in PageOutline(html, hints).elements})
                for html in as_strings(htmls)
            ]
        ]

    pages = pages.withColumn("page", xxhash64("host", "html"))
    hosts = layouts.select("host", expr(_ROOT_LAYOUT_SQL).alias("layout")).distinct()
    pages_to_parse = lookup_join(
        pages.select("host", "page", "html"),
        hosts,
        "host",
        _estimate_layout_bytes(hosts),
    ).dropna()
    remaining = materialize(
        map_column(
            pages_to_parse, ["html"], extract_element_tokens, "elements array<long>"
        ).distinct()
    )
    levels = []
    for _ in range(depth):
        best_layouts = _select_best_layout(_match_child_layouts(remaining, layouts))
        remaining = materialize(
            remaining.drop("layout").join(best_layouts, ["host", "page"])
        )
        levels.append(remaining)
    assignments = materialize(
        _select_best_layout(reduce(DataFrame.unionByName, levels))
    )
    joined = lookup_join(
        pages, assignments.drop("host"), "page", _estimate_layout_bytes(assignments)
    )
    return joined.withColumn("layout", coalesce("layout", expr(_ROOT_LAYOUT_SQL))).drop(
        "page"
    )


def with_template_classes(
    pages: DataFrame, templates: DataFrame, hints: bool = True
) -> DataFrame:
    """Add to ``pages`` (host, html) the ``classes`` of each page's layout and its ancestors, outermost first."""
    depth = templates.agg(F.max("depth")).first()[0]
    if not depth:
        return _join_layout_classes(
            pages.withColumn("layout", expr(_ROOT_LAYOUT_SQL)), templates
        ).drop("layout")
    ancestors_sql = "explode(transform(sequence(0, size(narrowest)), depth -> slice(narrowest, 1, depth))) AS layout"
    ancestors = materialize(
        templates.selectExpr("host", "layout AS narrowest")
        .distinct()
        .selectExpr("*", ancestors_sql)
    )
    inherited = _join_layout_classes(ancestors, templates).selectExpr(
        "host", "narrowest AS layout", "inline(classes)"
    )
    layouts = materialize(
        ancestors.select("host", "layout").filter(size("layout") > 0).distinct()
    )
    return _join_layout_classes(
        _with_layout(pages, layouts, depth, hints), inherited
    ).drop("layout")


def _tokenise_pages(pages: DataFrame, hints: bool) -> DataFrame:
    """Return each distinct page of a host as a token sequence, with a count and prose length per distinct token."""

    def tokenise_page(html: str) -> tuple:
        page = PageOutline(html, hints)
        prose_offsets = page.prose_before()
        prose_chars = Counter()
        counts = Counter(page.tokens)
        for element in page.elements:
            prose_chars[element.token] += (
                prose_offsets[element.stop] - prose_offsets[element.start]
            )
        return page.tokens, list(counts.values()), list(map(prose_chars.get, counts))

    def tokenise_batch(htmls: pa.Array) -> list:
        return list(zip(*map(tokenise_page, as_strings(htmls))))

    pages_with_host = pages.select(extract_host(col("url")), "html").dropna()
    tokenised = map_column(
        pages_with_host,
        ["html"],
        tokenise_batch,
        "tokens array<long>, counts array<int>, prose array<long>",
    )
    return tokenised.filter(size("tokens") > 2).distinct()


def _find_candidate_classes(pages: DataFrame) -> DataFrame:
    """Group shared tokens by occurrence vector. Each vector is an XOR of hashes, which allows partial aggregation."""
    token_stats = arrays_zip(array_distinct("tokens").alias("token"), "counts", "prose")
    hashed = _with_layout_id(pages).select(
        "layout_id", xxhash64("tokens").alias("page"), token_stats.alias("tallies")
    )
    occurrences = hashed.select("*", posexplode("tallies")).select(
        "layout_id", "page", "pos", "col.*"
    )
    vectors = occurrences.groupBy("layout_id", "token").agg(
        bit_xor(xxhash64("page", "counts")).alias("class_id"),
        count("*").alias("n_pages"),
        F.sum("pos").alias("place"),
        (F.sum("prose") / F.sum("counts")).alias("prose"),
    )
    members = sort_array(collect_list(struct("place", "token", "prose"))).alias(
        "members"
    )
    classes = (
        vectors.filter(col("n_pages") >= MIN_PAGES)
        .groupBy("layout_id", "class_id", "n_pages")
        .agg(members)
    )
    # Only element tokens have non-null prose. A text-only class is a common passage or a duplicated article.
    element_classes = classes.filter(
        exists("members.prose", lambda prose: prose.isNotNull())
    )
    layouts = materialize(
        _with_layout_id(
            pages.groupBy("host", "layout").agg(count("*").alias("layout_pages"))
        )
    )
    joined = lookup_join(
        element_classes,
        layouts,
        "layout_id",
        _estimate_layout_bytes(layouts),
        same_keys=_with_layout_id(pages),
    )
    layout_cols = "host", "layout", "size(layout) AS depth", "layout_pages"
    return joined.selectExpr(
        *layout_cols, "class_id", "n_pages", "members.token AS tokens", "members.prose"
    )


def _assign_sublayouts(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign pages containing any of ``classes`` to the sublayout of the class that covers the most elements."""
    class_elements = F.filter("tokens", lambda _, i: get("prose", i).isNotNull())
    marker = struct(
        (col("n_pages") * size(class_elements)).alias("weight"),
        array_min(class_elements).alias("token"),
    )
    layouts = classes.select("host", concat("layout", array(marker)).alias("layout"))
    keyed_pages = pages.withColumn("page", xxhash64("host", "layout", "tokens"))
    page_elements = F.filter(
        array_distinct("tokens"), lambda _, i: get("prose", i).isNotNull()
    )
    matches = materialize(
        _match_child_layouts(keyed_pages.withColumn("elements", page_elements), layouts)
    )
    best_layouts = _select_best_layout(matches)
    # Keep enough pages per layout for reliable inference, even if most were assigned to a higher-weight layout.
    support_pages = top_n_per_group(
        matches, ["host", "layout"], ["page"], SUFFICIENT_PAGES
    )
    assignments = best_layouts.unionByName(
        support_pages.join(best_layouts.drop("page").distinct(), ["host", "layout"])
    ).distinct()
    return keyed_pages.drop("layout").join(assignments, ["host", "page"]).drop("page")


def _match_classes_batch(token_lists: pa.Array, class_lists: pa.Array) -> list:
    def match_page(tokens: list[int], classes: list[dict]) -> list[tuple]:
        class_ids = [token_class["class_id"] for token_class in classes]
        parents = match_nested_classes(
            tokens, [token_class["tokens"] for token_class in classes]
        )
        return [
            (class_ids[idx], parent and (class_ids[parent[0]], parent[1]))
            for idx, parent in parents.items()
        ]

    return [list(map(match_page, token_lists.to_pylist(), class_lists.to_pylist()))]


def _filter_valid_classes(pages: DataFrame, candidates: DataFrame) -> DataFrame:
    page_classes = _join_layout_classes(
        pages.select("host", "layout", "tokens"), candidates
    ).filter("classes IS NOT NULL")
    match_schema = "struct<class_id: long, parent: struct<class_id: long, gap: int>>"
    page_matches = map_column(
        _with_layout_id(page_classes).drop("host", "layout"),
        ["tokens", "classes"],
        _match_classes_batch,
        f"fits array<{match_schema}>",
    )
    matches = page_matches.select("layout_id", inline("fits"))
    match_stats = matches.groupBy("layout_id", "class_id").agg(
        count("*").alias("n_valid"), F.min("parent").alias("parent")
    )
    joined = _with_layout_id(candidates).join(match_stats, ["layout_id", "class_id"])
    return joined.filter(col("n_valid") >= MIN_VALID_SHARE * col("n_pages")).drop(
        "layout_id", "n_valid"
    )


def infer_templates(pages: DataFrame, hints: bool = True) -> DataFrame:
    """Return the valid classes for every host and layout in ``pages`` (url, html) as a materialized DataFrame.

    There is one row per class: host, layout (empty for the whole host), depth (the length of layout), class_id,
    n_pages, tokens (in order), prose (for an element start token, the element's mean prose character count) and parent
    (the enclosing class_id and gap; null at the top level). Duplicate pages count once. Pages without a host or without
    content are ignored, and a single page is not enough to infer a template.
    """
    remaining = materialize(_tokenise_pages(pages, hints)).withColumn(
        "layout", expr(_ROOT_LAYOUT_SQL)
    )
    levels = []
    while True:
        candidates = materialize(_find_candidate_classes(remaining))
        frequent = candidates.filter(
            col("n_pages") >= MIN_PAGE_SHARE * col("layout_pages")
        )
        levels.append(
            materialize(_filter_valid_classes(remaining, frequent.drop("layout_pages")))
        )
        # Each sublayout has fewer pages than its parent, so the loop terminates.
        optional = candidates.filter("n_pages < layout_pages")
        unmatched = materialize(
            optional.join(levels[-1], ["host", "layout", "class_id"], "left_anti")
        )
        if unmatched.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        remaining = materialize(_assign_sublayouts(remaining, unmatched))

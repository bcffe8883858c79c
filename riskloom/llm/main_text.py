"""Extract the article from web pages by matching each page to its host's template and selecting the content slot.

Slots contain everything that varies between pages, including ads and comments, so the template is traversed top-down.
Each step selects the candidate with the most non-template prose across the host's pages, or an earlier candidate that
follows the headline and has enough of it. This finds even a one-line article next to a long sidebar.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm.page_outline import HEADINGS, Element, PageOutline
from riskloom.llm.page_templates import (
    SUFFICIENT_PAGES,
    infer_templates,
    extract_host,
    match_nested_classes,
    with_template_classes,
)
from riskloom.llm.slices import as_strings, map_column

# Minimum weight, as a fraction of the highest candidate weight, for a candidate after the headline to be selected.
MIN_CONTENT_SHARE = 0.25

_LABEL_TAGS = HEADINGS | {"th", "dt"}
# Headings that introduce comment and related-article sections.
_APPENDIX_PATTERN = re.compile(
    r"(\d+ |reader )?comments( \(\d+\))?:?|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
# Tags that always close the sections they contain, and tags that only wrap a heading.
_SECTION_TAGS = frozenset("section article main aside details".split())
_HEADING_WRAPPER_TAGS = frozenset("header hgroup summary".split())


@dataclass(slots=True)
class _ContentCandidate:
    """An element's body text, or a group of its child regions with the same tag and name (or token, if unnamed)."""

    spans: list[tuple[int, int]]
    weight: float
    regions: list[Element]


class _ArticleSpan(NamedTuple):
    """The article's block range, whether it is an ``<article>`` element, and the regions skipped during traversal."""

    start: int
    stop: int
    is_declared: bool
    passed_over: list[Element]


class _TemplateMatchedPage:
    def __init__(self, html: str, classes: list[dict], hints: bool):
        self._page = page = PageOutline(html, hints)
        self._hints = hints
        self._prose = page.prose_before()
        self._usual_prose, self._n_pages = {}, {}
        levels = [
            self._fitting(list(level))
            for _, level in groupby(classes, lambda c: c["depth"])
        ]
        self._learn(levels[0] if levels else [], refines=False)
        for matched_classes in levels[1:]:
            refines = self._knows_article()
            if not (refines and self._are_versions(matched_classes)):
                self._learn(matched_classes, refines)

    def _fitting(self, classes: list[dict]) -> list[dict]:
        return [
            classes[i]
            for i in match_nested_classes(
                self._page.tokens, [c["tokens"] for c in classes]
            )
        ]

    def _learn(self, matched_classes: list[dict], refines: bool) -> None:
        """Add a layout's classes. If it only ``refines`` the previous one (e.g. many comments), keep prior weights."""
        blocks = self._page.blocks
        avg_prose = {
            token: prose
            for c in matched_classes
            for token, prose in zip(c["tokens"], c["prose"])
        }
        self._usual_prose = avg_prose | self._usual_prose if refines else avg_prose
        self._n_pages = {
            token: c["n_pages"] for c in matched_classes for token in c["tokens"]
        } | self._n_pages
        self._shown_on = [self._n_pages.get(block.token, 0) for block in blocks]
        template_prose = (
            block.prose if n_pages else 0
            for block, n_pages in zip(blocks, self._shown_on)
        )
        self._fixed = list(accumulate(template_prose, initial=0))
        self._headline = self._find_headline()

    def _opening(self) -> list[int]:
        """Return the first two non-template prose blocks from the headline on, or the two longest if there is none."""
        blocks = self._page.blocks
        prose_indices = [
            i for i, block in enumerate(blocks) if block.prose and not self._shown_on[i]
        ]
        if self._headline is None:
            return sorted(prose_indices, key=lambda i: -blocks[i].prose)[:2]
        return [i for i in prose_indices if i >= self._headline.start][:2]

    def _knows_article(self) -> bool:
        """Return whether the classes added so far cover every ancestor of the article's opening blocks."""
        ancestors = (
            e
            for i in self._opening()
            for e in self._page.elements
            if e.start <= i < e.stop
        )
        return all(element.token in self._usual_prose for element in ancestors)

    def _are_versions(self, matched_classes: list[dict]) -> bool:
        """Return whether a layout's pages share the article's first block, so their common text is not a template."""
        return any(
            self._page.blocks[i].token in c["tokens"]
            for i in self._opening()[:1]
            for c in matched_classes
        )

    def _find_headline(self) -> Element | None:
        """Return the ``<h1>`` with the most text under it. Template headings, such as the site name, rank last."""
        blocks = self._page.blocks
        headings = (
            element
            for element in self._page.elements
            if element.tag == "h1" and element.start < element.stop
        )
        titles = [title for title in headings if not blocks[title.start].furniture]
        ends = dict(zip(titles, [*(title.start for title in titles[1:]), len(blocks)]))
        return max(
            titles,
            key=lambda t: (
                not self._shown_on[t.start],
                self._varying(t.start, ends[t]),
            ),
            default=None,
        )

    def _varying(self, start: int, stop: int) -> int:
        return (
            self._prose[stop]
            - self._prose[start]
            - (self._fixed[stop] - self._fixed[start])
        )

    def _weight(self, element: Element) -> float:
        """Return the amount of non-template prose: the host average for template elements, otherwise this page's."""
        avg_prose = self._usual_prose.get(element.token)
        if avg_prose is None:
            return self._varying(element.start, element.stop)
        return max(
            0.0, avg_prose - (self._fixed[element.stop] - self._fixed[element.start])
        )

    def _holds_headline(self, element: Element) -> bool:
        return (
            self._headline is not None
            and element.start <= self._headline.start < element.stop
        )

    def _body_weight(self, element: Element) -> float:
        return max(
            0.0,
            self._weight(element)
            - (self._weight(self._headline) if self._holds_headline(element) else 0),
        )

    def _parts(self, element: Element) -> list[_ContentCandidate]:
        candidates = defaultdict(lambda: _ContentCandidate([], 0.0, []))
        prev_stop = element.start
        for child in [*element.children, None]:
            start = child.start if child else element.stop
            if direct_prose := self._varying(prev_stop, start):
                candidates[None].spans.append((prev_stop, start))
                candidates[None].weight += direct_prose
            if child:
                candidate = candidates[
                    None if child.plain else (child.tag, child.name or child.token)
                ]
                candidate.spans.append((child.start, child.stop))
                candidate.weight += self._body_weight(child)
                candidate.regions += [] if child.plain else [child]
                prev_stop = child.stop
        return list(candidates.values())

    def _main_part(
        self, element: Element, candidates: list[_ContentCandidate]
    ) -> _ContentCandidate:
        top_candidate = max(candidates, key=lambda c: c.weight)
        if not self._holds_headline(element):
            return top_candidate
        body_start = self._headline.stop
        min_weight = MIN_CONTENT_SHARE * top_candidate.weight
        eligible = [
            c
            for c in candidates
            if c.weight >= min_weight and c.spans[-1][1] > body_start
        ]
        return min(
            eligible,
            key=lambda c: next(span for span in c.spans if span[1] > body_start),
            default=top_candidate,
        )

    def _slot(self) -> _ArticleSpan:
        headline_in_article = any(
            self._is_article(e) and self._holds_headline(e) for e in self._page.elements
        )
        element = self._page.elements[0]
        skipped_regions = []
        while not self._is_article(element) and (candidates := self._parts(element)):
            selected = self._main_part(element, candidates)
            if not (headline_in_article or selected.weight):
                break
            children = (
                list(filter(self._holds_headline, element.children))
                if headline_in_article
                else selected.regions
            )
            skipped_regions += [
                region
                for other in candidates
                if other is not selected
                for region in other.regions
            ]
            if len(children) != 1:
                return _ArticleSpan(
                    selected.spans[0][0], selected.spans[-1][1], False, skipped_regions
                )
            element = children[0]
        return _ArticleSpan(
            element.start, element.stop, self._is_article(element), skipped_regions
        )

    def _is_article(self, element: Element) -> bool:
        return self._hints and element.tag == "article"

    def _is_menu(self, region: Element) -> bool:
        if self._varying(region.start, region.stop) or self._holds_headline(region):
            return False
        return any(
            not block.prose and not block.furniture
            for block in self._page.blocks[region.start : region.stop]
        )

    def _content(self, slot: _ArticleSpan) -> list[int]:
        """Return the block indices of the headline, lead and slot, excluding boilerplate and link-only regions."""
        blocks = self._page.blocks
        headline = self._headline
        excluded_regions = [
            e
            for e in slot.passed_over
            if e.stop <= slot.start and not self._holds_headline(e)
        ]
        if self._varying(slot.start, slot.stop):
            slot_regions = (
                e
                for e in self._page.elements
                if slot.start <= e.start and e.stop <= slot.stop and not e.plain
            )
            excluded_regions += filter(self._is_menu, slot_regions)
        excluded_indices = {
            i for region in excluded_regions for i in range(region.start, region.stop)
        }
        lead = (
            range(headline.start, slot.start)
            if headline and not self._shown_on[headline.start]
            else ()
        )
        indices = [i for i in lead if i < headline.stop or blocks[i].prose]
        indices += range(slot.start, slot.stop)
        return [
            i for i in indices if i not in excluded_indices and not blocks[i].furniture
        ]

    def _sections(self) -> Iterator[tuple[Element, int]]:
        """Return each heading with its section end: the container's end or the next same- or higher-level heading."""
        blocks = self._page.blocks
        root = self._page.elements[0]
        ends = {root: root.stop}
        open_headings = []
        headings = []
        for element in self._page.elements:
            for child in element.children:
                # A section continues past an element that only wraps its heading.
                is_wrapper = element.tag in _HEADING_WRAPPER_TAGS or (
                    child.start,
                    child.stop,
                ) == (element.start, element.stop)
                ends[child] = (
                    ends[element]
                    if is_wrapper and element.tag not in _SECTION_TAGS
                    else element.stop
                )
            if (
                element.tag in HEADINGS
                and element.start < element.stop
                and not blocks[element.start].furniture
            ):
                while open_headings and open_headings[-1].tag >= element.tag:
                    prev_heading = open_headings.pop()
                    ends[prev_heading] = min(ends[prev_heading], element.start)
                open_headings.append(element)
                headings.append(element)
        return ((heading, ends[heading]) for heading in headings)

    def _without_appendices(self, indices: list[int]) -> list[int]:
        """Drop comment and related-article sections, keeping any article text that follows them."""
        blocks = self._page.blocks
        starts = {
            i
            for i in indices[1:]
            if blocks[i].tag in HEADINGS and _APPENDIX_PATTERN.fullmatch(blocks[i].text)
        }
        if not starts:
            return indices
        dropped = {
            i
            for title, end in self._sections()
            if title.start in starts
            for i in range(title.start, end)
        }
        return [i for i in indices if i not in dropped]

    def _without_template(self, indices: list[int], is_declared: bool) -> list[int]:
        """Drop template text except in-article headings. Without ``<article>``, also trim leading/trailing links."""
        blocks = self._page.blocks
        non_template = [
            i
            for i in indices
            if not self._shown_on[i] and (blocks[i].prose or blocks[i].tag in HEADINGS)
        ]
        # Pages that share their headline, or all of their text, are versions of the same article.
        if not non_template or (
            is_declared
            and self._shown_on[indices[0]]
            and blocks[indices[0]].tag == "h1"
        ):
            return indices
        if not is_declared:
            indices = [i for i in indices if non_template[0] <= i <= non_template[-1]]
        return [
            i
            for i in indices
            if self._shown_on[i] < SUFFICIENT_PAGES
            or (i < non_template[-1] and blocks[i].tag in _LABEL_TAGS)
        ]

    def main_text(self) -> str:
        slot = self._slot()
        indices = (
            self._without_appendices(self._content(slot))
            if self._hints
            else self._content(slot)
        )
        return "\n".join(
            self._page.blocks[i].text
            for i in self._without_template(indices, slot.is_declared)
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, hints: bool = True
) -> DataFrame:
    """Return page_id, url and the extracted text for each row of ``pages`` (page_id, url, html).

    The text contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. A line break ends a block. The text is empty for null, empty or boilerplate-only html.

    ``templates`` is a precomputed result of ``infer_templates``; by default, templates are inferred from ``pages``.
    A page with a null url, or whose host has no template, is treated as a single slot and scored on its own text.
    ``hints`` enables semantic markup hints, such as ``<nav>``, ``<article>`` or ``class="comments"``, and drops
    sections under headings such as "Comments" or "Related stories".
    """
    templates = infer_templates(pages, hints) if templates is None else templates
    pages_with_classes = with_template_classes(
        pages.select("page_id", "url", "html", extract_host(col("url"))),
        templates,
        hints,
    )

    def extract_batch(htmls: pa.Array, class_lists: pa.Array) -> list:
        inputs = zip(as_strings(htmls), class_lists.to_pylist())
        return [
            [
                _TemplateMatchedPage(html, classes or [], hints).main_text()
                for html, classes in inputs
            ]
        ]

    return map_column(
        pages_with_classes.drop("host"),
        ["html", "classes"],
        extract_batch,
        "text string",
    )

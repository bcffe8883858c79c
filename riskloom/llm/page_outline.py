"""Parse possibly malformed HTML into a tree of elements, a list of text blocks and a token sequence.

A token represents an element start, an element end or a text block. Its hash includes the DOM path, so the same tag
or text at a different location in the page produces a different token.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# Block-level tags for body text and for page layout. All other tags are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADINGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address details summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr".split())
LAYOUT_TAGS = TABLE_TAGS | set(
    "div section article main header footer nav aside menu dialog form fieldset hgroup center td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
} | dict.fromkeys(HEADINGS, HEADINGS)

# Tags whose content is never extracted, followed by the tags and class/id/role keywords that indicate boilerplate.
NON_CONTENT_TAGS = frozenset(
    "noscript template svg iframe object canvas audio video select button label".split()
)
BOILERPLATE_TAGS = frozenset("nav menu aside footer dialog form".split())
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer contentinfo
    copyright sidebar aside complementary widget related recommended trending share sharing social
    notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored
    comment comments reply replies disqus
    """.split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>?.*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier labels such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_QUALIFIER = re.compile(r"^(has|with|no|tag|category)[-_]|[-_](enabled|free)$")
_SERIAL_NUMBER = re.compile(r"\d{3}|\d[a-zA-Z]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning ``blocks[start:stop]``. ``plain`` is True for body text and False for a layout region."""

    tag: str
    name: str
    token: int
    start: int
    furniture: bool = False
    stop: int = 0
    plain: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class TextBlock:
    """A block of text. ``prose`` is its non-link character count, or 0 for boilerplate (``furniture``)."""

    text: str
    tag: str
    token: int
    prose: int
    furniture: bool = False


def _hash_token(text: str, seed: int) -> int:
    """Hash ``text`` to an even value that fits in a long. An element's end token is its start token plus one."""
    return xxh3_64_intdigest(text.encode(), seed) >> 2 << 1


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return the element's name without page-specific IDs, its class/id/role keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    name = " ".join(
        sorted(label for label in labels if not _SERIAL_NUMBER.search(label))
    )
    semantic_labels = (label for label in labels if not _QUALIFIER.search(label))
    parts = (
        part.rstrip("0123456789")
        for label in semantic_labels
        for part in re.split("[-_]", label)
    )
    words = frozenset(
        word.lower()
        for part in parts
        if part.isalpha()
        for word in _NAME_WORD.findall(part)
    )
    return (
        name,
        words,
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


_parse_attributes_cached = lru_cache(1 << 14)(_parse_attributes)


class PageOutline:
    """A parsed page: its text ``blocks``, its ``elements`` in document order (root first), and its ``tokens``.

    If ``hints`` is True, elements whose markup identifies them as menus, ads, etc. are flagged as boilerplate.
    """

    def __init__(self, html: str, hints: bool = True):
        self.blocks: list[TextBlock] = []
        self.elements = [Element("", "", 0, 0)]
        self.tokens = [0]
        self._hints = hints
        self._open = self.elements[:]
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._silencer = ""
        self._n_silencers = 0
        self._n_skipped = Counter()

        parts = iter(_MARKUP.split(html))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag and (tag := tag.lower()) not in IGNORED_TAGS:
                if self._n_silencers:
                    self._skip_tag(tag, closing)
                elif closing:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text and not self._n_silencers:
                self._add_text(text)
        while self._open:
            self._close()
        self._mark_furniture()

    def prose_before(self) -> list[int]:
        """Return prefix sums of the blocks' ``prose`` counts, starting at 0 and ending with the page total."""
        return list(accumulate((block.prose for block in self.blocks), initial=0))

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            # In link-dense blocks such as menus, the non-link text is only separators, so it does not count as prose.
            prose_chars = (
                len(text) - self._link_chars
                if 3 * self._link_chars < 2 * len(text)
                else 0
            )
            self.blocks.append(
                TextBlock(
                    text, element.tag, _hash_token(text, element.token + 1), prose_chars
                )
            )
            if prose_chars or element.tag in HEADINGS:
                self.tokens.append(self.blocks[-1].token)
        self._pieces, self._link_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        name, words, hidden = (
            _parse_attributes_cached if len(attributes) < 200 else _parse_attributes
        )(attributes)
        is_boilerplate = hidden or (
            self._hints and self._declares_furniture(tag, words)
        )
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            self._open_element(tag, name, is_boilerplate)
        elif (is_boilerplate or tag in NON_CONTENT_TAGS) and not attributes.endswith(
            "/"
        ):
            self._silencer, self._n_silencers, self._n_skipped = tag, 1, Counter()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _declares_furniture(self, tag: str, words: frozenset[str]) -> bool:
        if self._n_open["pre"]:
            return False
        if (tag == "header" or "header" in words) and tag not in HEADINGS:
            if not (
                self._n_open["article"]
                or self._n_open["main"]
                or words & {"article", "entry", "post"}
            ):
                return True
        return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)

    def _skip_tag(self, tag: str, closing: str) -> None:
        """Track nesting inside a skipped inline element. Skipping ends when it or an enclosing element closes."""
        depth_delta = -1 if closing else 1
        if tag == self._silencer:
            self._n_silencers += depth_delta
        elif closing and self._n_open[tag] and self._n_skipped[tag] <= 0:
            self._n_silencers = 0
            self._end_tag(tag)
        else:
            self._n_skipped[tag] += depth_delta

    def _open_element(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._open[-1]
        token = _hash_token(f"{tag} {name}", parent.token)
        if tag in LAYOUT_TAGS:
            # Sibling regions with identical markup can have different roles, so include their position in the hash.
            self._n_siblings[token] += 1
            token = _hash_token(str(self._n_siblings[token]), token)
        element = Element(tag, name, token, len(self.blocks), is_boilerplate)
        parent.children.append(element)
        self.elements.append(element)
        self.tokens.append(token)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._close().tag != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        element.stop = len(self.blocks)
        if element.tag in TABLE_TAGS:
            element.plain = all(child.plain for child in element.children)
        elif element.tag == "section" and not element.name:
            element.plain = all(
                child.plain and child.tag != "h1" for child in element.children
            )
        else:
            is_unnamed_leaf = (
                not element.name
                and not element.children
                and element.stop - element.start <= 1
            )
            element.plain = is_unnamed_leaf or element.tag in FLOW_TAGS
        self.tokens.append(element.token + 1)
        self._n_open[element.tag] -= 1
        self._in_link = False
        return element

    def _mark_furniture(self) -> None:
        """Flag the blocks in boilerplate elements, exempting wrappers around the headline and most of the prose."""
        prose_offsets = self.prose_before()
        h1_offsets = list(
            accumulate((block.tag == "h1" for block in self.blocks), initial=0)
        )
        marked_until = 0
        for element in self.elements:
            if element.furniture and element.start >= marked_until:
                start, stop = element.start, element.stop
                is_main = h1_offsets[stop] > h1_offsets[start] or (
                    stop - start == len(self.blocks) > 2
                )
                is_container = element.tag in (
                    "form",
                    "div",
                    "section",
                    "article",
                    "main",
                    "table",
                )
                if not (
                    is_container
                    and is_main
                    and 2 * (prose_offsets[stop] - prose_offsets[start])
                    > prose_offsets[-1]
                ):
                    for block in self.blocks[start:stop]:
                        block.furniture, block.prose = True, 0
                    marked_until = stop

"""Tokenize an HTML page into tags and text runs, each with the features used to score it."""

import re
from collections import Counter
from typing import NamedTuple

from ticketloom.llm.markup import (
    BLOCK_TAGS,
    MARKUP_PATTERN,
    parse_attributes,
    unescape_html,
    extract_raw_text,
)
from ticketloom.llm.page_layout import (
    LIST_TAGS,
    Container,
    find_densest_span,
    aggregate_container_counts,
)

# Void elements, elements that group paragraphs, and blocks implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav td".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Minimum words in a title, which excludes most site names, and maximum words in the byline below it.
_TITLE_WORDS, _BYLINE_WORDS = 3, 12

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords that some sites also use on the element that wraps the whole page.
_LAYOUT_WORDS = ("footer", "form", "header", "menu", "nav", "side", "sidebar")
# Tags and keywords that indicate the article itself (2) or the page section that contains it (1).
_CONTENT_HINT_SCORES = {
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
# A class such as `has-sidebar` or `tag-cookies` describes an element's contents, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag or a run of `size` words at `offset`. `text` is its output text, or None to start a new block.

    `features` holds the token kind (`tag` or `word`), followed by one value for each of `FEATURES`.
    """

    offset: int
    size: int
    text: str | None
    features: tuple[str, str, str, str, str]


# name: the tag name, or the enclosing block for text. link: whether the token is inside a link. mark: whether it is
# inside an element marked as content. dense: whether it is inside the span returned by `find_densest_span`.
FEATURES = ("name", "link", "mark", "dense")


class _Element(NamedTuple):
    name: str
    block: str
    container: Container
    furniture: str = ""
    mark: int = 0
    link: bool = False


def tokenize_page(page: str, *, read_hints: bool = True) -> list[Token]:
    """Tokenize a page, reducing boilerplate elements and link-only containers to their enclosing tags.

    If `read_hints` is false, boilerplate and content hints are ignored, as if the page used only plain `div` elements.
    """
    reader = _parse_page(page, _Reader(read_hints, wrappers=("form",)))
    if reader.has_buried_content and not reader.top_mark():
        reader = _parse_page(page, _Reader(read_hints, wrappers=_LAYOUT_WORDS))
    return reader.tokens()


def _parse_page(page: str, reader: "_Reader") -> "_Reader":
    position = 0
    for match in MARKUP_PATTERN.finditer(page):
        start = match.start()
        if start > position:
            reader.words(position, page[position:start])
        raw_text_tag, closing, name, attributes = match.groups()
        if closing:
            reader.close(start, name.lower())
        elif name:
            reader.open(start, name.lower(), attributes)
        elif raw_text_tag and raw_text_tag.lower() == "title":
            reader.title = reader.title or extract_raw_text(match[0])
        position = match.end()
    reader.words(position, page[position:])
    return reader


class _Reader:
    """Tracks the stack of open elements in a page, tolerating missing and unmatched end tags.

    Elements marked as content are kept even inside boilerplate, if the boilerplate reason is listed in `wrappers`.
    """

    def __init__(self, read_hints: bool, wrappers: tuple[str, ...]) -> None:
        self.read_hints = read_hints
        self.wrappers = wrappers
        self.has_buried_content = False
        self.title = ""
        self.title_at: int | None = None
        self.words_since_title = 0
        self.block_at: int | None = None
        self.containers = [Container(None, "", -1)]
        self.stack = [_Element("", "div", self.containers[0])]
        self.open_names: Counter[str] = Counter()
        self.seen: list[tuple[int, int, str | None, str, str, _Element]] = []

    def words(self, offset: int, raw_text: str) -> None:
        element = self.stack[-1]
        is_content_headline = (
            element.furniture == "header"
            and element.block == "h1"
            and element.mark
            and not element.link
        )
        if element.furniture and not is_content_headline:
            self.has_buried_content |= element.mark > 0
            return
        text = unescape_html(raw_text)
        # For writing systems without spaces, count one word per ten characters.
        n_words = max(len(text.split()), len(text.strip()) // 10)
        self.seen.append((offset, n_words, text, "word", element.block, element))
        if not n_words:
            return
        container = element.container
        if self.block_at is None:
            self.block_at = offset
            container.blocks += 1
        self._follow_title(text, n_words, element)
        if (
            element.link
            and self.title_at != self.block_at
            and not (element.block == "h1" and element.mark)
        ):
            container.link_words += n_words
        else:
            container.own_words += n_words
            container.all_words += n_words
            container.has_headline |= element.block == "h1"

    def _follow_title(self, text: str, n_words: int, element: _Element) -> None:
        """Track a heading that matches at least half of the page title, and the text immediately after it."""
        if element.block in _HEADING_TAGS and self.title_at != self.block_at:
            heading = " ".join(text.split())
            is_title = (
                n_words >= _TITLE_WORDS
                and 2 * len(heading) >= len(self.title)
                and heading in self.title
            )
            self.title_at, self.words_since_title = (
                self.block_at if is_title else None
            ), 0
            element.container.holds_title |= is_title
        if self.title_at is not None and self.words_since_title <= _BYLINE_WORDS:
            element.container.title_at = self.title_at
            self.words_since_title += 0 if element.block in _HEADING_TAGS else n_words

    def open(self, offset: int, name: str, attributes: str) -> None:
        block = self.stack[-1].block
        if (block == "p" and name in BLOCK_TAGS and name != "br") or (
            block == name and name in _SIBLING_CLOSED_TAGS
        ):
            self.close(offset, block)
        parent = self.stack[-1]
        container = parent.container
        if name in _CONTAINER_TAGS or name in LIST_TAGS:
            self.containers.append(container := Container(container, name, offset))
        hints = (
            _extract_hints(name, attributes, parent, self.wrappers)
            if self.read_hints
            else ("", 0)
        )
        element = _Element(
            name,
            name if name in BLOCK_TAGS else parent.block,
            container,
            *hints,
            parent.link or name == "a",
        )
        self._tag(offset, element, parent)
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self.stack.append(element)
            self.open_names[name] += 1

    def close(self, offset: int, name: str) -> None:
        if not self.open_names[name]:
            return
        while True:
            element = self.stack.pop()
            self.open_names[element.name] -= 1
            if element.name == element.container.name:
                element.container.end = offset
            if element.name == name:
                return self._tag(offset, element, self.stack[-1])

    def _tag(self, offset: int, element: _Element, parent: _Element) -> None:
        if element.name in BLOCK_TAGS:
            self.block_at = None
        if not (parent.furniture and element.furniture):
            self.seen.append(
                (
                    offset,
                    1,
                    None if element.name in BLOCK_TAGS else "",
                    "tag",
                    element.name,
                    element,
                )
            )

    def top_mark(self) -> int:
        return max(
            (
                element.mark
                for _, size, _, kind, _, element in self.seen
                if kind == "word" and size
            ),
            default=0,
        )

    def tokens(self) -> list[Token]:
        aggregate_container_counts(self.containers)
        dense_start, dense_end = find_densest_span(self.containers)
        max_content_score = self.top_mark()
        return [
            Token(
                offset,
                size,
                text,
                (
                    kind,
                    "div" if name in _CONTAINER_TAGS else name,
                    "yes" if element.link else "no",
                    (
                        "none"
                        if not max_content_score
                        else "yes" if element.mark >= max_content_score else "no"
                    ),
                    "yes" if dense_start < offset < dense_end else "no",
                ),
            )
            for offset, size, text, kind, name, element in self.seen
            if not element.container.is_menu
            or offset in (element.container.start, element.container.end)
        ]


def _extract_hints(
    name: str, raw_attributes: str, parent: _Element, wrappers: tuple[str, ...]
) -> tuple[str, int]:
    """Return an element's boilerplate reason (empty if there is none) and its content hint score."""
    attributes = parse_attributes(raw_attributes) if raw_attributes else {}
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return "hidden", parent.mark
    words = set()
    if attributes and name not in ("html", "body"):
        hint_text = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", hint_text)
            )
        }
    reasons = (words & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_TAGS)
    if parent.mark == _CONTENT_HINT_SCORES["article"]:
        # A header inside an article contains the headline, so it is not boilerplate.
        reasons.discard("header")
    if reasons and name != "main":
        return min(reasons), parent.mark
    content_score = max(_CONTENT_HINT_SCORES.get(word, 0) for word in (name, *words))
    overrides_boilerplate = name == "main" or (
        content_score > 0 and parent.furniture in wrappers
    )
    return "" if overrides_boilerplate else parent.furniture, max(
        content_score, parent.mark
    )

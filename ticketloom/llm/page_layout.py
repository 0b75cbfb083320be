"""Locate dense text and link-only containers from a page's DOM structure, without class or id hints."""

from collections.abc import Sequence
from dataclasses import dataclass

LIST_TAGS = frozenset(("ol", "ul"))
# Containers that may hold the main content even if they consist of links.
_NON_MENU_TAGS = frozenset(("article", "body", "main", "td"))
# Maximum non-link words in a menu, allowing for a caption such as "Advertisement" or "You may also like".
_CAPTION_WORDS = 4
# Word weights: next to a headline, in a child container, and far from the heading that matches the page title.
_BESIDE_HEADLINE = 3.0
_IN_CHILD = 0.6
_FAR_FROM_TITLE = 0.2


@dataclass(slots=True, eq=False)
class Container:
    """An element that groups blocks, spanning offsets `start` to `end`. Link text counts only towards `link_words`.

    `wrapped_words` counts words in single-block children, and `child_words` those in other children. `holds_title`
    flags the container of the heading that matches the page title. `title_at` is that heading's offset, set on
    both its container and the container whose text immediately follows it.
    """

    parent: "Container | None"
    name: str
    start: int
    end: float = float("inf")
    blocks: int = 0
    children: int = 0
    own_words: int = 0
    wrapped_words: int = 0
    child_words: int = 0
    all_words: int = 0
    link_words: int = 0
    has_headline: bool = False
    holds_title: bool = False
    title_at: int | None = None
    is_menu: bool = False

    def density(self) -> float:
        if self.has_headline or self.holds_title:
            return (
                _BESIDE_HEADLINE * (self.own_words + self.wrapped_words)
                + _IN_CHILD * self.child_words
            )
        return self.own_words + _IN_CHILD * (self.wrapped_words + self.child_words)


def aggregate_container_counts(containers: Sequence[Container]) -> None:
    """Roll up counts into parent containers and flag menus. Expects the root first and parents before children."""
    for child in reversed(containers[1:]):
        parent = child.parent
        is_list = child.name in LIST_TAGS
        is_mostly_links = (
            child.all_words <= _CAPTION_WORDS
            and child.link_words >= 3 * max(child.all_words, 1)
        )
        child.is_menu = (
            is_mostly_links
            and not child.has_headline
            and child.name not in _NON_MENU_TAGS
        )
        if child.is_menu and not is_list:
            continue
        parent.blocks += child.blocks
        parent.children += child.blocks > 0
        parent.all_words += child.all_words
        parent.link_words += child.link_words
        if is_list:
            parent.own_words += child.own_words
            parent.child_words += child.wrapped_words + child.child_words
        elif child.blocks > 1:
            parent.child_words += child.own_words or (
                child.child_words if child.children == 1 else 0
            )
        else:
            parent.wrapped_words += child.all_words
            if child.title_at is not None and parent.name not in ("", "body"):
                parent.title_at = child.title_at
                parent.holds_title |= child.holds_title
    for child in containers[1:]:
        child.is_menu |= child.parent.is_menu


def find_densest_span(containers: Sequence[Container]) -> tuple[int, float]:
    """Return the start and end offsets, both exclusive, of the densest container and its preceding title heading."""
    has_title = any(container.holds_title for container in containers)

    def score_container(container: Container) -> float:
        is_far_from_title = (
            has_title and container.title_at is None and not container.has_headline
        )
        return container.density() * (_FAR_FROM_TITLE if is_far_from_title else 1)

    best = max(containers, key=score_container)
    return (
        best.start if best.title_at is None else min(best.start, best.title_at - 1)
    ), best.end

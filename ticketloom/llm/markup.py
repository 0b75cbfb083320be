"""HTML parsing helpers for tags, text blocks and character references. All patterns run in linear time."""

import html
import re

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

# Matches a tag (capturing `closing`, `name` and `attributes`), a comment, a declaration or a raw text element.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|textarea|title)(?=[\s/>]) .*? (?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<closing>/?) (?P<name>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }


def unescape_html(text: str) -> str:
    """Decode character references in `text`, first truncating numeric ones to stay within Python's int digit limit."""
    return (
        html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def extract_raw_text(element: str) -> str:
    """Extract the text of a complete element with no child tags, such as `title`, as a single line."""
    return join_text_blocks(
        [unescape_html(element.partition(">")[2].rsplit("</", 1)[0])]
    )


def join_text_blocks(blocks: list[str]) -> str:
    """Collapse whitespace within each block and join the non-empty blocks with newlines."""
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

"""Parse a web page into block-level elements and the text blocks between their tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre".split(),
    "summary tfoot th thead ul".split(),
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICIT_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}, "p": HEADING_TAGS}
IMPLICIT_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe|template)[\s>].*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")


class Element(NamedTuple):
    """A block-level element.

    ``role`` is a hash of the tags and class names on the path from the root. ``is_furniture``
    flags boilerplate and hidden elements.
    """

    parent: int
    role: int
    tag: str
    is_furniture: bool


class Block(NamedTuple):
    """A text block inside ``element``. ``place`` is the number of elements opened before it."""

    element: int
    place: int
    text: str
    link_chars: int


def hash_token(text: str, role: int) -> int:
    """Hash a text or tag, seeded by its role so that the hash differs between roles."""
    return xxh3_64_intdigest(text.encode(), role) >> 1


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements and blocks in document order, tolerating missing and stray end tags."""
    elements, blocks = [Element(0, 0, "", False)], []
    stack, open_tag_counts = [0], Counter()
    text_parts = []
    link_chars = 0
    in_link = False
    skip_stack = []
    position = 0

    def close_element() -> str:
        closed_tag = elements[stack.pop()].tag
        open_tag_counts[closed_tag] -= 1
        return closed_tag

    for markup in [*_MARKUP.finditer(html), None]:
        start, end = markup.span() if markup else (len(html), len(html))
        if start > position and not skip_stack:
            text_parts.append(_decode_char_refs(html[position:start]))
            link_chars += len(text_parts[-1]) * in_link
        position = end
        _, is_end_tag, tag, attributes = (
            markup.groups("") if markup else ("", "", "br", "")
        )
        tag = tag.lower()
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            if text := " ".join("".join(text_parts).split()):
                blocks.append(Block(stack[-1], len(elements), text, link_chars))
            text_parts, link_chars = [], 0
        if tag not in BLOCK_TAGS:
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            if skip_stack and tag == skip_stack[0]:
                skip_stack.pop() if is_end_tag else skip_stack.append(tag)
            elif not (
                skip_stack or is_end_tag or open_tag_counts["pre"]
            ) and _should_skip_content(tag, attributes):
                skip_stack = [tag]
        elif is_end_tag:
            in_link, skip_stack = False, []
            while open_tag_counts[tag] and close_element() != tag:
                pass
        else:
            while (
                open_tag := elements[stack[-1]].tag
            ) == "p" or open_tag in IMPLICIT_END_TAGS.get(tag, ()):
                close_element()
            elements.append(
                _create_child_element(stack[-1], elements[stack[-1]], tag, attributes)
            )
            stack.append(len(elements) - 1)
            open_tag_counts[tag] += 1
    return elements, blocks


def _create_child_element(
    parent_index: int, parent: Element, tag: str, attributes: str
) -> Element:
    name, is_boilerplate = _parse_attributes(attributes)
    role = hash_token(f"<{tag} {name}>", parent.role)
    return Element(parent_index, role, tag, is_boilerplate or tag in BOILERPLATE_TAGS)


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integer strings, so decimal references are truncated to eight
    significant digits, which decode to the same result.
    """
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _should_skip_content(tag: str, attributes: str) -> bool:
    """Return whether an inline element's content should be skipped."""
    if tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
        return False
    return tag in CONTROL_TAGS or _parse_attributes(attributes)[1]


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the first class, id or role without digits, and a flag for boilerplate or hidden."""
    if not attributes:
        return "", False
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = (
        re.findall("[a-z]+", _MODIFIER_CLASS.sub("", " ".join(names))) if names else []
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    is_boilerplate = (
        is_hidden or "header" in names or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    return re.sub("[0-9]+", "", names[0]) if names else "", is_boilerplate

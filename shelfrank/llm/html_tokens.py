"""Tokenize HTML into a flat sequence of tags and text, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Block-level elements, void elements, and elements implicitly closed by a sibling of the same name.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role, that usually indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsored "
    "subscribe widget".split()
)
# Keywords that mark a class as a layout modifier, as in "has-sidebar".
LAYOUT_KEYWORDS = frozenset(["has", "no", "with", "without"])

# Tags that mark the main content; higher values are more specific.
CONTENT_MARKERS = {"main": 1, "article": 2}

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])
             .*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Furniture:
    """An element matching ``BOILERPLATE_TAGS`` or ``BOILERPLATE_KEYWORDS``.

    It is likely boilerplate, but may still contain the article.

    Attributes:
        label: the tag name, plus any classes, ids and roles that contain a boilerplate keyword.
        outer: the nearest boilerplate ancestor.
        depth: the boilerplate nesting depth, including this element.
        has_title: whether it contains an ``h1``, as article wrappers do and comments do not.
    """

    label: str
    outer: "Furniture | None"
    depth: int
    has_title: bool = False


class Token(NamedTuple):
    """A tag, the start tag of a boilerplate element, or the text between two tags.

    Attributes:
        kind: "tag", "furniture" (boilerplate) or "words".
        element: the tag name; for text, the name of the enclosing block or link.
        style: the element's CSS class, falling back to that of the nearest ancestor with one.
        count: 1 for a tag, or the word count for text.
        text: the token's contribution to the extracted text.
        marked: the highest ``CONTENT_MARKERS`` value among its ancestors, or 0.
        inside: the innermost enclosing boilerplate element.
        withheld: its text when inside boilerplate, used only if the article is there too.
    """

    kind: str
    element: str
    style: str
    count: int
    text: str
    marked: int
    inside: Furniture | None
    withheld: str


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    holder: str = ""
    style: str = ""
    marked: int = 0
    is_hidden: bool = False
    inside: Furniture | None = None


class _OpenElementStack:
    """The stack of open elements, with browser-style handling of implied end tags."""

    def __init__(self) -> None:
        self.top = _Element()
        self._below: list[_Element] = []
        self._names: Counter[str] = Counter()

    def make_way(self, name: str) -> None:
        if name in BLOCK_TAGS and name != "br" and self.top.block == "p":
            self.close("p")
        if name in OPTIONAL_END_TAGS and self.top.block == name:
            self.close(name)

    def open(self, element: _Element) -> None:
        self._below.append(self.top)
        self._names[element.name] += 1
        self.top = element

    def close(self, name: str) -> _Element | None:
        """Close the innermost element with this name, if any, along with its open descendants."""
        while self._names[name]:
            closed, self.top = self.top, self._below.pop()
            self._names[closed.name] -= 1
            if closed.name == name:
                return closed
        return None


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts, styles and the content of hidden elements."""
    tokens, stack, offset = [], _OpenElementStack(), 0
    for match in _MARKUP_RE.finditer(page):
        _add_text_token(tokens, stack.top, page[offset : match.start()])
        offset = match.end()
        _, slash, name, raw_attrs = match.groups()
        if name and not slash:
            _add_start_tag(tokens, stack, name.lower(), raw_attrs)
        elif name and (closed := stack.close(name.lower())):
            if not closed.is_hidden and closed.inside in (None, stack.top.inside):
                tokens.append(
                    _make_tag_token("tag", closed.name, closed.style, stack.top)
                )
        elif name and name.lower() in ("p", "br"):
            _add_text_token(tokens, stack.top, " ")
    _add_text_token(tokens, stack.top, page[offset:])
    return tokens


def _add_text_token(tokens: list[Token], parent: _Element, raw: str) -> None:
    if raw and not parent.is_hidden:
        # Truncate numeric entities: eight digits already exceed Unicode; int() rejects thousands.
        text = (
            html.unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        count = len(text.split())
        tokens.append(
            _make_token("words", parent.holder, parent.style, count, text, parent)
        )


def _add_start_tag(
    tokens: list[Token], stack: _OpenElementStack, name: str, raw_attrs: str
) -> None:
    stack.make_way(name)
    parent = stack.top
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    css_class = attrs.get("class") or parent.style
    # Reset inherited state at <main>, because some sites wrap the whole page in a form.
    in_hidden, boilerplate = (
        (False, None) if name == "main" else (parent.is_hidden, parent.inside)
    )
    hint_attrs = {} if name in ("html", "body", "main") else attrs
    is_hidden = in_hidden or _is_hidden(hint_attrs)
    labels = _get_boilerplate_labels(hint_attrs) if hint_attrs else []
    is_boilerplate = name in BOILERPLATE_TAGS or bool(labels)
    if not in_hidden:
        kind = "furniture" if is_boilerplate or is_hidden else "tag"
        tokens.append(_make_tag_token(kind, name, css_class, parent))
    if is_boilerplate:
        boilerplate = Furniture(
            " ".join([name, *labels]),
            boilerplate,
            boilerplate.depth + 1 if boilerplate else 1,
        )
    ancestor = boilerplate if name == "h1" and not is_hidden else None
    while ancestor and not ancestor.has_title:
        ancestor.has_title, ancestor = True, ancestor.outer
    if (
        name not in VOID_TAGS
        and not raw_attrs.endswith(('"/', "'/", " /"))
        and raw_attrs != "/"
    ):
        block = name if name in BLOCK_TAGS else parent.block
        container = name if name in BLOCK_TAGS or name == "a" else parent.holder
        marker_level = max(parent.marked, CONTENT_MARKERS.get(name, 0))
        stack.open(
            _Element(
                name, block, container, css_class, marker_level, is_hidden, boilerplate
            )
        )


def _make_tag_token(kind: str, name: str, css_class: str, parent: _Element) -> Token:
    return _make_token(
        kind, name, css_class, 1, " " if name in BLOCK_TAGS else "", parent
    )


def _make_token(
    kind: str, element: str, css_class: str, count: int, text: str, parent: _Element
) -> Token:
    content_text, boilerplate_text = ("", text) if parent.inside else (text, "")
    return Token(
        kind,
        element,
        css_class,
        count,
        content_text,
        parent.marked,
        parent.inside,
        boilerplate_text,
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )


def _get_boilerplate_labels(attrs: dict[str, str]) -> list[str]:
    labels = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role")).lower().split()
    )
    tokenized_labels = ((label, re.split("[-_]", label)) for label in labels)
    return [
        label
        for label, words in tokenized_labels
        if LAYOUT_KEYWORDS.isdisjoint(words)
        and BOILERPLATE_KEYWORDS.intersection(words)
    ]

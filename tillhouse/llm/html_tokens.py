"""Tokenize HTML into tags and text spans, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)

# Elements used for text structure rather than page layout.
PROSE = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table "
    "tbody td tfoot th thead tr ul".split()
)

# Token name for a collapsed boilerplate element, such as a menu or sidebar.
BOILERPLATE = "furniture"

# Elements without an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is never rendered as text.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|iframe"

# Tag names, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with".split())

# Marker for an element that is not displayed.
_HIDDEN = "hidden"

# Markers that also appear on layout wrappers around an article, as in "content-sidebar-wrap".
_WRAPPER_MARKERS = frozenset(["form", "sidebar"])

_PAGE_LEVEL_ELEMENTS = frozenset(["html", "body", "main"])

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ARTICLE = re.compile(r"<article[\s>]", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A tag identified by ``name``, or a ``text`` span whose name is "text" or "link"."""

    offset: int
    name: str
    text: str | None
    landmark: int


@dataclass
class _Part:
    """Content statistics for a page or boilerplate element, excluding nested boilerplate."""

    offset: int = -1
    parent: "_Part | None" = None
    marks: frozenset[str] = frozenset()
    words: int = 0
    has_article: bool = False
    has_prose: bool = False


def tokenize(page: str) -> Iterator[Token]:
    """Yield a page's tokens in document order, in linear time.

    Comments, scripts and styles are dropped. A boilerplate element and its content collapse into
    one tag, unless it wraps the page's article. An end tag also closes any unclosed descendants.
    A token's ``landmark`` is 2 within an ``article``, 1 elsewhere within ``main``, and otherwise 0.
    """
    tokens = list(_iter_tokens(page, ()))
    has_article_text = any(
        token.landmark == 2 and (token.text or "").strip() for token in tokens
    )
    wrapper_offsets = (
        ()
        if has_article_text and len(_ARTICLE.findall(page)) == 1
        else _find_article_wrappers(page)
    )
    yield from _iter_tokens(page, wrapper_offsets) if wrapper_offsets else tokens


def _find_article_wrappers(page: str) -> set[int]:
    """Return the offsets of elements that look like boilerplate but wrap the page's article.

    The article must have more words than the page has outside boilerplate. Comments and teasers
    often use ``article`` too, so non-wrapper markers are overridden only if the page is otherwise
    empty.
    """
    root, *boilerplate_parts = _parts(page)

    def contains_article(part: _Part) -> bool:
        if part.words <= root.words or part.marks & {_HIDDEN, "template"}:
            return False
        if part.marks <= _WRAPPER_MARKERS:
            return part.has_article or part.has_prose and not root.has_prose
        return part.has_article and not root.words

    def rank(part: _Part) -> tuple[bool, bool, int]:
        return part.marks <= _WRAPPER_MARKERS, part.has_article, part.words

    wrapper = max(filter(contains_article, boilerplate_parts), key=rank, default=root)
    offsets = set()
    while wrapper is not root:
        offsets.add(wrapper.offset)
        wrapper = wrapper.parent
    return offsets


def _parts(page: str) -> list[_Part]:
    """Return the page root, then each boilerplate element with its own and inherited markers."""
    parts, depths, cursor = [_Part()], Counter(), 0
    open_elements = [(None, parts[0])]

    def count_words_until(stop: int) -> None:
        if not depths["a"] and (n_words := len(page[cursor:stop].split())):
            part = open_elements[-1][1]
            part.words += n_words
            part.has_article |= depths["article"] > 0
            part.has_prose |= depths["p"] + depths["article"] + depths["main"] > 0

    for match in _MARKUP.finditer(page):
        count_words_until(match.start())
        cursor = match.end()
        _, closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        name, part = name.lower(), open_elements[-1][1]
        if closing_slash:
            closed_tag = None if depths[name] else name
            while closed_tag != name:
                closed_tag, _ = open_elements.pop()
                depths[closed_tag] -= 1
        elif _has_content(name, attributes):
            if markers := _find_boilerplate_markers(
                name, attributes, depths["article"] > 0
            ):
                parts.append(part := _Part(match.start(), part, part.marks | markers))
            open_elements.append((name, parts[0] if name == "main" else part))
            depths[name] += 1
    count_words_until(len(page))
    return parts


def _iter_tokens(page: str, wrapper_offsets: Container[int]) -> Iterator[Token]:
    open_elements, depths, boilerplate_depth, cursor = [], Counter(), None, 0

    def make_token(offset: int, name: str, text: str | None = None) -> Token:
        return Token(
            offset, name, text, 2 if depths["article"] else min(depths["main"], 1)
        )

    def make_text_token(stop: int) -> Token:
        return make_token(cursor, "link" if depths["a"] else "text", page[cursor:stop])

    for match in _MARKUP.finditer(page):
        if boilerplate_depth is None and cursor < match.start():
            yield make_text_token(match.start())
        cursor = match.end()
        _, closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        name, should_emit = name.lower(), boilerplate_depth is None
        if closing_slash:
            closed_tag = None if depths[name] else name
            while closed_tag != name:
                closed_tag = open_elements.pop()
                depths[closed_tag] -= 1
            if not should_emit and len(open_elements) <= boilerplate_depth:
                should_emit = len(open_elements) < boilerplate_depth
                boilerplate_depth = None
            if should_emit:
                yield make_token(match.start(), name)
            continue

        if name == "main":
            should_emit, boilerplate_depth = True, None
        has_content = _has_content(name, attributes)
        can_collapse = (
            should_emit and has_content and match.start() not in wrapper_offsets
        )
        if can_collapse and _find_boilerplate_markers(
            name, attributes, depths["article"] > 0
        ):
            boilerplate_depth = len(open_elements)
            yield make_token(match.start(), name if name in INLINE else BOILERPLATE)
        elif should_emit:
            yield make_token(match.start(), name)
        if has_content:
            open_elements.append(name)
            depths[name] += 1
    if boilerplate_depth is None and cursor < len(page):
        yield make_text_token(len(page))


def _has_content(name: str, attributes: str) -> bool:
    return name not in _VOID and not f" {attributes}".endswith(('"/', "'/", " /"))


def _find_boilerplate_markers(name: str, attributes: str, in_article: bool) -> set[str]:
    """Return an element's boilerplate markers.

    A header inside an article contains its title, so it does not count as boilerplate.
    """
    markers = {name} & _BOILERPLATE_ELEMENTS
    for attribute, value in (
        _ATTRIBUTE.findall(attributes) if name not in _PAGE_LEVEL_ELEMENTS else ()
    ):
        attribute = attribute.lower()
        if attribute == "hidden" or attribute == "style" and _INVISIBLE.search(value):
            return {_HIDDEN}
        # Ignore the id of a heading or paragraph, since it is an anchor generated from the text.
        if attribute in ("class", "role") or attribute == "id" and name not in PROSE:
            for identifier in value.split():
                words = {word.lower() for word in _NAME_PARTS.findall(identifier)}
                if not words & _MODIFIER_WORDS:
                    markers |= words & _BOILERPLATE_WORDS
    return markers - {"header"} if in_article else markers

"""Parse an HTML page into text blocks and score their containers for main content extraction."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html import unescape

# Unclosed markup matches to the end of the page, which avoids retrying failed matches. The
# standard library's parser takes quadratic time on such pages, and raises on some others.
_MARKUP = re.compile(r"""(?aisx) <!(?=--) .*? (?: --> | \Z )
    | <(?P<raw> script|style|textarea|title ) [\s/>] .*? (?: </(?P=raw) [^>]* >? | \Z )
    | <(?P<end> /? ) (?P<tag> [a-z][^\s/>]* )
        (?P<attributes> (?: =\s*"[^"]*"? | =\s*'[^']*'? | [^>=]+ | = )* ) >?
    | <[!?/] [^>]* >?""")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_DECIMAL_REFERENCE = re.compile(r"(?a)&#0*(\d{1,8})\d*")

_SKIPPED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set("article center div main section td".split()) | _BOILERPLATE_TAGS
_GROUPING_TAGS = _CONTAINER_TAGS | set("dl ol table ul".split())
_BREAK_TAGS = {"br", "hr"}
_BLOCK_TAGS = _GROUPING_TAGS | set(
    "address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li p "
    "pre summary th tr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = re.compile(
    r"(?<![a-z0-9])(ad|adbox|adslot|advert[a-z]*|alert|aside|banner|breadcrumb|comment|commentlist"
    r"|complementary|consent|contentinfo|cookie[a-z]*|copyright|dialog|discussion|foot|footer|gdpr"
    r"|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    r"|recommended|related|replies|reply|share|side|sidebar|signup|social|sponsor[a-z]*|subscribe"
    r"|teaser|topbar|widget)s?\d*(?![a-z0-9])"
)
# Class names such as "has-comments" that describe an element's state or topic, not its role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_MAX_PATH_DEPTH = 8
_SCORE_PROPAGATION_FACTOR = 0.5
_ARTICLE_BONUS = 5.0
_MAX_LINK_DENSITY = 0.7


@dataclass(eq=False)
class _Element:
    """An HTML element and statistics about its subtree. Lengths are in characters."""

    tag: str
    name: str = ""
    parent: _Element | None = None
    path: tuple[str, ...] = ()
    furniture: str | None = None
    is_unseen: bool = False
    is_article: bool = False
    has_landmark: bool = False
    is_kept: bool = True
    headline: int = 0
    own_prose: int = 0
    prose: int = 0
    linked: int = 0
    links: int = 0
    parts: dict = field(default_factory=lambda: defaultdict(list))


class PageOutline:
    """Parses a page in linear time, even if its HTML is malformed or deeply nested."""

    def __init__(self, html: str) -> None:
        self._elements = [_Element("div")]
        self._open = self._elements.copy()
        self._open_blocks = self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[tuple[_Element, str]] = []
        self._pieces: list[str] = []
        self._read(html)
        self._scores = self._scored_containers()

    def best_path(self) -> str | None:
        """Return the normalised path of the highest-scoring container on this page."""
        best = max(self._scores, key=self._scores.get, default=None)
        return best and ">".join(best.path)

    def paths(self) -> list[str]:
        """Return the distinct normalised paths of all containers with non-link text."""
        return sorted({">".join(container.path) for container in self._scores})

    def best_is_one_of_several_parts(self) -> bool:
        """Return whether extracting at :meth:`best_path` also includes sibling containers."""
        return bool(self._scores) and len(self._parts_with_best(self._scores)) > 1

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Extract the text at the first match in ``paths``, falling back to the best container.

        When a path matches, the text of its best container and of any siblings with the same path
        is returned in document order.
        """
        path_matches = (
            [c for c in self._scores if ">".join(c.path) == path] for path in paths
        )
        if candidates := next(filter(None, path_matches), None):
            selected = self._parts_with_best(candidates)
        else:
            selected = {max(self._scores, key=self._scores.get, default=None)}
        for element in self._elements[1:]:
            if element.is_kept and element.parent in selected:
                selected.add(element)
        return "\n".join(text for block, text in self._blocks if block in selected)

    def _parts_with_best(self, candidates: Iterable[_Element]) -> set[_Element]:
        """Return the best candidate and any siblings with its path that continue the article."""
        best = max(candidates, key=self._scores.get)
        siblings = {
            c for c in self._scores if c.parent is best.parent and c.path == best.path
        }
        is_unnamed = best.tag in ("div", "td") and not best.name
        if not is_unnamed or self._scores.get(best.parent, 0) >= self._scores[best]:
            return siblings
        # Unnamed containers share a path regardless of content. Treat them as boilerplate, such as
        # a legal notice, if they sit next to a complete article or are bare text next to paragraphs.
        if best.is_article:
            return {best}
        return set(filter(_has_blocks, siblings)) if _has_blocks(best) else siblings

    def _read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and not is_end_tag:
                self._start(tag.lower(), attributes)
            if is_end_tag or (tag and tag != "a" and attributes.endswith("/")):
                self._end(tag.lower())
        self._add_text(html[position:])
        while self._open:
            self._close_innermost()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS or tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _BREAK_TAGS or tag in _SKIPPED_TAGS:
            return
        while tag in _BLOCK_TAGS and self._open_blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_innermost()

        parent = self._open[-1]
        element = _Element(
            tag, parent=parent, path=parent.path, is_article=tag == "article"
        )
        element.is_unseen = parent.is_unseen or tag in _HIDDEN_TAGS
        if tag in _BOILERPLATE_TAGS:
            element.furniture = tag
        # Inside code blocks, class names such as "comment" are only for syntax highlighting.
        if attributes and not (self._open_tags["pre"] or self._open_tags["code"]):
            _read_attributes(element, attributes)
        if element.furniture == "header" and (
            self._open_tags["article"] or tag not in _GROUPING_TAGS
        ):
            element.furniture = None
        if tag in _CONTAINER_TAGS:
            segment = f"{tag}.{_SERIAL_NUMBER.sub('', element.name)}".rstrip(".")
            element.path = (*parent.path, segment)[-_MAX_PATH_DEPTH:]
        element.has_landmark = (
            tag in ("h1", "main", "article") and not element.furniture
        )

        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS:
            remaining = self._open_tags[tag] - 1
            while self._open_tags[tag] > remaining >= 0:
                self._close_innermost()
            return
        while self._open_tags[tag] and self._open[-1] is not self._open_blocks[-1]:
            if self._close_innermost().tag == tag:
                return

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if not data or element.is_unseen:
            return
        if "&" in data:
            data = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", data))
        self._pieces.append(data)
        if self._open_tags["a"]:
            element.linked += len(data.strip())
        else:
            element.own_prose += len(data.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append((self._open_blocks[-1], text))
        self._pieces.clear()

    def _close_innermost(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        element.prose += element.own_prose
        if parent := element.parent:
            parent.prose += element.prose
            parent.linked += element.linked
            parent.links += element.links + (element.tag == "a")
            parent.has_landmark |= element.has_landmark
        return element

    def _scored_containers(self) -> dict[_Element, float]:
        """Drop boilerplate and menus, then score each container by its remaining non-link text.

        An article scores its full text length, with a bonus. Other containers count their own text
        and that of repeated similar children in full, but discount the rest, so that a wrapper
        ranks below the content it wraps.
        """
        root, *descendants = self._elements
        for element in descendants:
            element.is_kept = element.parent.is_kept and not _is_boilerplate(
                element, root.prose
            )

        scores = {}
        child_chars = Counter()
        article_chars = Counter()
        for element in reversed(
            [element for element in self._elements if element.is_kept]
        ):
            text_chars = child_chars[element] + element.own_prose
            if not text_chars:
                continue
            # An <h1> marks its container as an article, unless it is just the site title.
            has_headline = (
                0 < element.headline < text_chars
                and 2 * article_chars[element] < text_chars
            )
            is_article = element.is_article or (has_headline and element is not root)
            element.is_article = is_article
            score = (
                text_chars
                if is_article
                else element.own_prose + _score_children(element)
            )
            if element.tag in _CONTAINER_TAGS:
                scores[element] = score * (_ARTICLE_BONUS if is_article else 1)
            if parent := element.parent:
                child_chars[parent] += text_chars
                article_chars[parent] += (
                    text_chars if is_article else article_chars[element]
                )
                parent.headline += text_chars * (element.tag == "h1")
                parent.parts[element.tag, element.name].append(score)
        return dict(reversed(scores.items()))


def _has_blocks(element: _Element) -> bool:
    return any(tag in _BLOCK_TAGS for tag, _ in element.parts)


def _score_children(element: _Element) -> float:
    score = 0.0
    for (tag, name), scores in element.parts.items():
        is_repeated = len(scores) > 1 and (name or tag == "section")
        score += sum(scores) * (
            1
            if is_repeated or tag not in _CONTAINER_TAGS
            else _SCORE_PROPAGATION_FACTOR
        )
    return score


def _read_attributes(element: _Element, text: str) -> None:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    if names:
        element.name = names[0][:40]
        words = _STATE_CLASS_PATTERN.sub(
            "", _CAMEL_CASE_BOUNDARY.sub("-", " ".join(names)).lower()
        )
        if keyword_match := _BOILERPLATE_KEYWORDS.search(words):
            element.furniture = keyword_match[1]
            element.is_unseen |= element.tag not in _BLOCK_TAGS
    element.is_article |= attributes.get("itemprop") == "articleBody"
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
        element.is_unseen = True


def _is_boilerplate(element: _Element, page_text_chars: int) -> bool:
    """Return whether an element is marked boilerplate or a link list, and not an article wrapper."""
    if element.furniture:
        can_be_wrapper = (
            element.furniture != "comment"
            and element.tag not in _BOILERPLATE_TAGS - {"form"}
        )
        return not (
            can_be_wrapper
            and element.has_landmark
            and 2 * element.prose > page_text_chars
        )
    is_link_dense = element.linked > _MAX_LINK_DENSITY * (
        element.linked + element.prose
    )
    return (
        is_link_dense
        and element.links > 1
        and element.tag in _GROUPING_TAGS
        and not element.has_landmark
    )

"""Parse an HTML page into a tree of elements and text blocks, and score each container as an article candidate."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Elements that may contain an article, and the other elements that start a new text block.
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav section table td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary th tr ul".split()
    )
)
# Tags that do not create a tree node: void elements and document-level tags.
_EMPTY_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, because their end tags are optional.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

# Boilerplate is detected by tag, or by a keyword in the class, id or role. Page region keywords can also appear on
# wrappers around the article, as in "with-sidebar"; non-article keywords do not.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_REGION_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs complementary
    contentinfo copyright foot footer header masthead menu menubar nav navbar navigation pager pagination promo rail
    share sharing side sidebar skip social sponsor sponsored toolbar topbar widget""".split()
)
_NON_ARTICLE_WORDS = set(
    """alert alertdialog comment commentlist comments consent cookie cookies dialog disqus gdpr modal newsletter notice
    popup recommended related replies reply respond responses signup subscribe""".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Generic layout keywords that can appear anywhere on a page.
_LAYOUT_WORDS = set(
    "block box cell col column container grid inner lg md panel row sm wrap wrapper xs".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Numeric character references with thousands of digits exceed Python's integer conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORDS = re.compile(r"[A-Za-z]+"), re.compile(r"[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names that vary across pages with the same template, or describe the article rather than the element.
_DYNAMIC_NAME = re.compile(
    r"(?:[-_][a-f]*\d|\d{4}).*|^(?:author|category|has|is|no|tag|with)-.*|^.*-(?:closed|disabled|enabled|open)$"
)
_SELF_CLOSING = {"/", " /", '"/', "'/"}

# Limit the nesting depth, as browsers do.
_MAX_DEPTH = 200
# Discount child scores so that a parent cannot win just by wrapping the article and an unrelated block.
_CHILD_SCORE_WEIGHT = 0.5
_BONUS_FOR_NAME = 1.5
_BONUS_FOR_TITLE = 2.0
_BONUS_FOR_TAG = 3.0
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(eq=False, slots=True)
class _Element:
    """A tree node. ``content`` holds child elements and text runs in document order; None marks a block boundary."""

    tag: str
    step: str
    words: frozenset[str] = frozenset()
    is_region: bool = False
    is_excluded: bool = False
    content: list[_Element | str | None] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_article: bool = False


def _classify_element(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's normalised path segment, its class/id/role keywords, and its region and exclusion flags."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # A heading's id is often an anchor slug of its text, as in "market-share".
    if tag in _HEADING_TAGS and len(_NAME_WORDS[0].findall(values.get("id", ""))) > 1:
        del values["id"]
    classes, ids, roles = (
        sorted(
            {
                _DYNAMIC_NAME.sub("", name[:100])
                for name in values.get(attribute, "").split()
            }
            - {""}
        )
        for attribute in ("class", "id", "role")
    )
    names = " ".join(classes + ids + roles)
    words = frozenset(
        word.lower() for pattern in _NAME_WORDS for word in pattern.findall(names)
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    path_segment = ".".join([tag, *classes]) if classes else "#".join([tag, *ids])
    if tag in _HEADING_TAGS or tag in ("th", "tr"):
        words -= {"header"}
    is_region = tag in _BOILERPLATE_TAGS or bool(words & _REGION_WORDS)
    return path_segment, words, is_region, bool(hidden or words & _NON_ARTICLE_WORDS)


class _TreeBuilder:
    """Single-pass tree builder that recovers from missing and unmatched end tags much as browsers do."""

    def __init__(self):
        self.open = [_Element("body", "body")]
        self._in_link = False

    def text(self, raw: str) -> None:
        element, text = self.open[-1], unescape(raw)
        element.content.append(text)
        chars = len(text.strip())
        element.chars += chars
        if self._in_link:
            element.link_chars += chars

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_implied(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self.open[-1].links += self._in_link
        if is_block or tag in ("br", "hr"):
            self.open[-1].content.append(None)
        if (
            tag in _EMPTY_TAGS
            or len(self.open) > _MAX_DEPTH
            or (not is_block and attributes[-2:] in _SELF_CLOSING)
        ):
            return
        # Inside code blocks, class names such as "comment" come from syntax highlighting.
        if attributes and not any(
            element.tag in ("code", "pre") for element in self.open[-3:]
        ):
            element = _Element(tag, *_classify_element(tag, attributes))
        else:
            element = _Element(tag, tag, is_region=tag in _BOILERPLATE_TAGS)
        self.open[-1].content.append(element)
        self.open.append(element)

    def end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.open[depth].tag
            if open_tag == tag or (open_tag in _HEADING_TAGS and tag in _HEADING_TAGS):
                self._close(depth)
                break
            if open_tag in _CONTAINER_TAGS and tag not in _BLOCK_TAGS:
                break
        if tag in _BLOCK_TAGS:
            self.open[-1].content.append(None)
        elif tag == "a":
            self._in_link = False

    def _close(self, depth: int) -> None:
        del self.open[depth:]
        self._in_link = self._in_link and any(
            element.tag == "a" for element in self.open
        )

    def _close_implied(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.open[depth].tag
            if open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(depth)
            elif open_tag in _BLOCK_TAGS:
                break


def _parse_html(html: str) -> _Element:
    builder = _TreeBuilder()
    parts = _MARKUP.split(
        _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.open[0]


def _children(element: _Element) -> list[_Element]:
    return [child for child in element.content if child.__class__ is _Element]


def _iter_headings(header: _Element) -> Iterator[_Element]:
    """Yield a header's headings at any depth, skipping excluded subtrees such as menus and notices."""
    for child in _children(header):
        if child.tag in _HEADING_TAGS:
            yield child
        elif not child.is_excluded:
            yield from _iter_headings(child)


def _looks_like_article(container: _Element) -> bool:
    """Return whether a container has an article keyword, or an ``h1`` and multiple paragraphs."""
    tags = [child.tag for child in _children(container)]
    return bool(container.words & _ARTICLE_WORDS) or (
        "h1" in tags and tags.count("p") > 1
    )


def _aggregate_text_stats(element: _Element) -> None:
    """Roll up character and link counts in place, marking boilerplate regions and link lists as excluded."""
    element.holds_article = element.tag in ("article", "main") or (
        element.tag in _CONTAINER_TAGS
        and not element.is_region
        and _looks_like_article(element)
    )
    for child in _children(element):
        if not child.is_excluded:
            _aggregate_text_stats(child)
            is_menu = (
                child.links >= _MENU_LINKS
                and child.link_chars > _MENU_LINK_SHARE * child.chars
            )
            is_wrapper = child.holds_article and (
                child.tag == "form" or child.tag not in _BOILERPLATE_TAGS
            )
            child.is_excluded = not is_wrapper and (
                child.is_region or (is_menu and child.tag != "p")
            )
        if not child.is_excluded:
            element.chars += child.chars
            element.link_chars += child.link_chars
            element.links += child.links
            element.holds_article |= child.holds_article


class Page:
    """A parsed page. ``scores`` maps each candidate container's normalised tag-and-class path to its score.

    A container's score is the non-link character count of its own blocks plus the weighted scores of its child
    containers, boosted for an ``article`` tag, an article keyword or a title. Containers with the same path are scored
    together as one text. Generic layout containers have uninformative paths, so only the highest-scoring one counts.
    """

    def __init__(self, html: str):
        self.scores: dict[str, float] = {}
        self._containers: dict[str, list[_Element]] = {}
        body = _parse_html(html)
        _aggregate_text_stats(body)
        self._chars = body.chars
        self._score(body, "")

    def _keeps(self, element: _Element) -> bool:
        """Return whether to keep an element. A region is an article wrapper only if it has most of the page's text."""
        return not element.is_excluded and (
            not element.is_region or 2 * element.chars > self._chars
        )

    def _parts(self, element: _Element) -> Iterator[_Element]:
        """Yield an element's nearest descendant containers and any headings outside them."""
        for child in _children(element):
            if child.is_excluded:
                continue
            if child.tag in _CONTAINER_TAGS or child.tag in _HEADING_TAGS:
                yield child
            else:
                yield from self._parts(child)

    def _score(self, container: _Element, path_prefix: str) -> tuple[str, float]:
        """Record scores for a container and its descendants, and return its path and its score before bonuses."""
        parts = list(self._parts(container))
        children = [part for part in parts if part.tag in _CONTAINER_TAGS]
        headings = {part.tag for part in parts} & _HEADING_TAGS
        is_layout = (
            container.tag in ("div", "td")
            and container.words <= _LAYOUT_WORDS
            and None in container.content
        )
        path = (
            path_prefix
            + container.step
            + ("" if not is_layout else ":titled" if "h1" in headings else ":box")
        )
        child_scores = [
            self._score(part, f"{path}>") for part in children if self._keeps(part)
        ]

        # Sections that share a path under a heading or an article keyword form one text, so they get full weight.
        groups_sections = container.tag != "body" and (
            headings or container.words & _ARTICLE_WORDS
        )
        child_weight = (
            1
            if groups_sections and len(dict(child_scores)) == 1
            else _CHILD_SCORE_WEIGHT
        )
        own_chars = (
            container.chars
            - container.link_chars
            - sum(part.chars - part.link_chars for part in children)
        )
        score = own_chars + child_weight * sum(score for _, score in child_scores)

        boosted_score = (
            container.chars - container.link_chars
            if container.tag == "article"
            else score
        )
        boosted_score *= _BONUS_FOR_TAG if container.tag == "article" else 1
        boosted_score *= _BONUS_FOR_NAME if container.words & _ARTICLE_WORDS else 1
        boosted_score *= (
            _BONUS_FOR_TITLE if "h1" in headings and container.tag != "body" else 1
        )
        prev_score = self.scores.get(path, 0)
        if not is_layout:
            self.scores[path] = max(
                prev_score, boosted_score
            ) + _CHILD_SCORE_WEIGHT * min(prev_score, boosted_score)
            self._containers.setdefault(path, []).append(container)
        elif boosted_score >= prev_score:
            self.scores[path], self._containers[path] = boosted_score, [container]
        return path, score

    def best_path(self) -> str:
        """Return the highest-scoring path based on this page alone. Ties go to the inner or earlier container."""
        return max(self.scores, key=self.scores.get)

    def _runs(self, element: _Element) -> Iterator[str | None]:
        for item in element.content:
            if item.__class__ is not _Element:
                yield item
            elif self._keeps(item):
                yield from self._runs(item)
            elif "header" in {item.tag, *item.words} and _ARTICLE_WORDS & {
                element.tag,
                *element.words,
            }:
                for heading in _iter_headings(item):
                    yield from (*self._runs(heading), None)

    def text(self, path: str) -> str:
        """Return the text of the containers at ``path``, one block per line, with boilerplate removed."""
        blocks = [[]]
        for container in self._containers[path]:
            for run in (*self._runs(container), None):
                if run is not None:
                    blocks[-1].append(run)
                elif blocks[-1]:
                    blocks.append([])
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

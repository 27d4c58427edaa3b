"""Parse a web page into scored containers and text blocks. Parsing takes linear time, even on malformed HTML."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

# Elements that may contain a page's article, and the other elements that delimit a text block.
CONTAINER_TAGS = frozenset("body article main section div td center form".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption table caption thead tbody
    tfoot tr th details summary fieldset legend nav menu header footer aside dialog""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text and is skipped without parsing.
OPAQUE_TAGS = frozenset(
    "script style title textarea noscript iframe template svg".split()
)
# The open blocks that a start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags and class, id or role keywords that indicate boilerplate, followed by keywords that indicate the article.
BOILERPLATE_TAGS = frozenset(
    "nav menu footer aside dialog button select label object video audio canvas".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead banner
    footer foot contentinfo copyright sidebar side aside complementary widget widgets related recommended share
    sharing social notice alert alertdialog cookie cookies consent gdpr disclaimer popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup login search
    comment comments replies reply respond discussion""".split()
)
ARTICLE_WORDS = frozenset("article post entry story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"main", "content"}

# Text weight decays by this factor per container level, so a wrapper needs much more text to outscore its best child.
SCORE_DECAY = 0.6
HEADLINE_BONUS = 2.0
CONTENT_WORD_BONUS = 1.15
BYLINE_CHARS = 120
MENU_LINKS = 3
MENU_LINK_DENSITY = 0.8

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in OPAQUE_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|js|tag|category|author|status|format)[-_]"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_ID = re.compile(r"(?<![a-z0-9])(?=[a-z]*+[0-9])[a-z0-9]{5,}|[0-9]+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with statistics aggregated over its subtree. The ``own_`` fields exclude nested containers."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    words: frozenset[str] = frozenset()
    furniture: bool = False
    in_content: bool = False
    size: int = 0
    link_size: int = 0
    links: int = 0
    weight: float = 0.0
    own_weight: float = 0.0
    has_headline: bool = False
    own_headline: bool = False
    has_main: bool = False

    @property
    def step(self) -> str:
        return self.tag + self.classes

    @property
    def score(self) -> float:
        """Content score. Text beside the headline counts double, as does all text in an article-like ancestor of it."""
        keywords = self.words | {self.tag}
        if self.has_headline and keywords & ARTICLE_WORDS:
            return self.weight * HEADLINE_BONUS * CONTENT_WORD_BONUS
        headline_boost = self.own_weight * (HEADLINE_BONUS - 1) * self.own_headline
        return (self.weight + headline_boost) * (
            CONTENT_WORD_BONUS if keywords & CONTENT_WORDS else 1.0
        )

    def absorb(self, child: "Element") -> None:
        self.link_size += child.link_size
        self.links += child.links
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        if child.tag in CONTAINER_TAGS:
            self.weight += SCORE_DECAY * child.weight
        else:
            self.weight += child.weight
            self.own_weight += child.own_weight
            self.own_headline |= child.own_headline


class Page:
    """A parsed page, with its elements in pre-order and its text blocks in document order."""

    def __init__(self, html: str) -> None:
        parser = _PageParser()
        parser.read(html)
        self.elements = parser.elements
        self.blocks = parser.blocks
        page_size = sum(element.size for element in self.elements)
        for element in reversed(self.elements[1:]):
            element.furniture = element.furniture or _is_boilerplate(element, page_size)
            element.parent.size += element.size
            if not element.furniture:
                element.parent.absorb(element)
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture

    def best_path(self) -> str | None:
        """Return the normalized tag-class path of the best container, or ``None`` if the page is all boilerplate."""
        element = _find_best_container(self.elements)
        steps = []
        if not element.score:
            return None
        while element:
            steps.append(element.step)
            element = element.parent
        return " ".join(reversed(steps))

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the text of the best container at the first matching path, falling back to the best one overall.

        Siblings of the same kind and a headline just before the container are included as parts of the article.
        """
        best = _find_best_container(
            next(filter(None, map(self._at, paths)), self.elements)
        )
        article_elements = {best}
        include_siblings = bool(best.classes) or best.tag == "section"
        for element in self.elements:
            is_matching_sibling = (
                include_siblings
                and element.parent is best.parent
                and element.step == best.step
            )
            if (
                is_matching_sibling or element.parent in article_elements
            ) and not element.furniture:
                article_elements.add(element)
        block_indices = [
            index
            for index, (element, _) in enumerate(self.blocks)
            if element in article_elements
        ]
        headline = (
            self._headline_before(block_indices[0])
            if block_indices and not best.has_headline
            else []
        )
        return "\n".join(
            [*headline, *(self.blocks[index][1] for index in block_indices)]
        )

    def _headline_before(self, first_block: int) -> list[str]:
        """Find the preceding headline, skipping a byline. Stop at a menu, as a heading above one is the site name."""
        skipped_chars = 0
        for element, text in reversed(self.blocks[:first_block]):
            if element.furniture or skipped_chars > BYLINE_CHARS:
                break
            if element.tag == "h1":
                return [text] if element.weight else []
            skipped_chars += len(text)
        return []

    def _at(self, path: str) -> list[Element]:
        steps = path.split(" ")
        depths = {self.elements[0]: 1}
        for element in self.elements[1:]:
            depth = depths.get(element.parent, len(steps))
            if (
                depth < len(steps)
                and element.step == steps[depth]
                and not element.furniture
            ):
                depths[element] = depth + 1
        return [
            element
            for element, depth in depths.items()
            if depth == len(steps) and element.tag in CONTAINER_TAGS
        ]


def _find_best_container(elements: Sequence[Element]) -> Element:
    """Return the highest-scoring container, choosing the first on a tie."""
    return max(
        (e for e in elements if e.tag in CONTAINER_TAGS and not e.furniture),
        key=lambda element: element.score,
    )


def _is_boilerplate(element: Element, page_size: int) -> bool:
    """Detect boilerplate, exempting an article's own header and a form or 'sidebar-layout' wrapping the whole page."""
    if element.has_main or (
        element.has_headline
        and element.tag != "header"
        and 2 * element.size > page_size
    ):
        return False
    if element.tag == "form" or element.words & BOILERPLATE_WORDS:
        return True
    if element.tag == "header" or "header" in element.words:
        return not (element.has_headline and element.in_content)
    is_link_dense = (
        element.links >= MENU_LINKS
        and element.link_size >= MENU_LINK_DENSITY * element.size
    )
    return (
        is_link_dense
        and element.tag in ("ul", "ol", "div", "section", "td")
        and not element.has_headline
    )


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, parent, furniture=tag in BOILERPLATE_TAGS, has_main=tag == "main"
    )
    element.has_headline = element.own_headline = tag == "h1"
    if attributes:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE.findall(attributes))
        }
        classes = [
            name
            for name in values.get("class", "").split()
            if not _STATE_CLASS.match(name)
        ]
        element.classes = "".join(
            sorted({"." + _GENERATED_ID.sub("#", name.lower()) for name in classes})
        )
        # A heading's id is derived from its text, so it says nothing about its role.
        names = [
            *classes,
            values.get("role", ""),
            "" if re.fullmatch("h[1-6]", tag) else values.get("id", ""),
        ]
        element.words = frozenset(
            word.lower() for word in _WORD.findall(" ".join(names))
        )
        element.furniture |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
    element.in_content = (
        parent.in_content or tag in CONTENT_WORDS or bool(element.words & CONTENT_WORDS)
    )
    return element


class _PageParser:
    """HTML parser that nests block elements as a browser would. Inline elements only mark text as linked or hidden."""

    def __init__(self) -> None:
        self.elements = [Element("body")]
        self.blocks: list[tuple[Element, str]] = []
        self._open: list[tuple[str, Element, bool]] = [
            ("body", self.elements[0], False)
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_size = 0

    def read(self, html: str) -> None:
        position = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups()
            if name is None or (tag := name.lower()) in ("html", "head", "body"):
                continue
            if tag in ("br", "hr"):
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in OPAQUE_TAGS:
                if not (tag == "svg" and attributes.endswith("/")):
                    position = _OPAQUE_END_PATTERNS[tag].search(html, position).end()
            elif tag not in VOID_TAGS:
                self._start(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            for implied_tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._open[-1][1].tag == implied_tag:
                    self._close(implied_tag)
        _, block, skip_text = self._open[-1]
        if tag in BLOCK_TAGS:
            block = _build_element(tag, attributes, block)
            self.elements.append(block)
        else:
            block.links += tag == "a"
            inline = _build_element(tag, attributes, block)
            has_boilerplate_name = inline.words & BOILERPLATE_WORDS and not (
                self._depths["pre"] or self._depths["code"]
            )
            skip_text = skip_text or inline.furniture or bool(has_boilerplate_name)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block, skip_text))

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        _, block, skip_text = self._open[depth]
        if tag in BLOCK_TAGS or skip_text or block is self._open[-1][1]:
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(_decode_entities(text))
            if self._depths["a"]:
                self._link_size += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._open[-1][1]
            link_size = min(self._link_size, len(text))
            block.size += len(text)
            block.link_size += link_size
            block.weight = block.own_weight = block.size - block.link_size
            self.blocks.append((block, text))
        self._pieces, self._link_size = [], 0


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numbers are truncated: they are invalid, and ``int`` rejects them."""
    if "&#" in text:
        text = re.sub(
            r"&#0*+([0-9]{1,8})?[0-9]*+(?<=[0-9])",
            lambda match: f"&#{match[1] or 0}",
            text,
        )
    return unescape(text)

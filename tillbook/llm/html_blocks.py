"""Parse HTML into a flat list of text blocks, with the metadata needed to classify them."""

import re
from collections import Counter
from html import unescape
from itertools import count
from statistics import geometric_mean
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as `has-sidebar` or `tag-cookies` describe page state, not the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "template svg canvas object video audio select datalist button".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}

# Tags and class/id/role keywords that typically indicate boilerplate or main content. They are only
# hints, used to weight an element's words relative to the rest of the page.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_FRAME_TAGS = {"header", "form"}
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo comment
    comments reply replies respond disqus related recommended cookie cookies consent gdpr notice
    alert disclaimer newsletter subscribe signup login share sharing social breadcrumb breadcrumbs
    pagination pager footer foot copyright legal contentinfo complementary popup modal dialog
    byline tags header masthead banner topbar toolbar nav navbar navigation menu sidebar side aside
    widget search""".split()
)
_CONTENT_WORDS = {"main", "content", "article", "post", "entry", "story"}
_FURNITURE_WEIGHT = 0.002
_DOUBTFUL_WEIGHT = 0.05
_CONTENT_WEIGHT = 4.0
_ARTICLE_WEIGHT = 8.0


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    Words are weighted by `promise` (a content boost, at least 1) times `trust` (a boilerplate
    penalty, at most 1). An element that changes either starts a new `region` of the page, except
    that elements merely named as content share one.
    """

    promise: float = 1.0
    trust: float = 1.0
    region: int = 0
    heading: int = 0
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """A run of text delimited by block-level tags."""

    text: str
    words: int
    link_density: float
    setting: ElementContext


def text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with entities decoded and whitespace collapsed.

    A line break counts as whitespace within a block. Unmatched end tags are ignored, and an end tag
    also closes any elements left open inside its element.
    """
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.add(html[pos : match.start()])
        pos, (closing_slash, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    parser.add(html[pos:])
    parser.end_block()
    return parser.blocks


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: str, element_id: int
) -> ElementContext:
    """Return the context inside an element, using `element_id` as the ID of any region it starts."""
    name_tokens, is_hidden = [], False
    if attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            name = name.lower()
            # Ignore heading ids, which only repeat the heading text.
            if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
                for identifier in _MODIFIER_CLASS.sub("", value.strip("\"'")).split():
                    name_tokens.append(
                        set(map(str.lower, _NAME_WORD.findall(identifier)))
                    )
            elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
                is_hidden = True
    hints = _get_hint_weights(tag, name_tokens, in_content=parent.promise > 1)
    # Conflicting hints, as in <article class="legal">, cancel out.
    penalty = min(geometric_mean(hints), 1) if hints else 1
    boost = max([parent.promise, *hints])
    return ElementContext(
        boost,
        parent.trust * penalty,
        element_id if penalty < 1 or tag == "article" else parent.region,
        int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        parent.link or tag == "a" and "href" in attributes.lower(),
        parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
    )


def _get_hint_weights(
    tag: str, name_tokens: list[set[str]], in_content: bool
) -> list[float]:
    """Return a weight for the tag and for each class, id or role name that matches a known hint."""
    exempt_names = {"header"} if in_content else set()
    hints = []
    if tag in ("article", "main"):
        hints.append(_ARTICLE_WEIGHT if tag == "article" else _CONTENT_WEIGHT)
    elif tag in _BOILERPLATE_TAGS:
        hints.append(_FURNITURE_WEIGHT)
    elif tag in _FRAME_TAGS and tag not in exempt_names:
        hints.append(_DOUBTFUL_WEIGHT)
    for tokens in name_tokens:
        if (tokens - exempt_names) & _BOILERPLATE_WORDS:
            hints.append(_DOUBTFUL_WEIGHT)
        elif tag in _BLOCK_TAGS and tokens & _CONTENT_WORDS:
            hints.append(_CONTENT_WEIGHT)
    return hints


class _PageParser:
    """Parser state: the stack of open elements, the current block and the completed blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [("", ElementContext())]
        self.open_tags = Counter()
        self.numbers = count(1)
        self.parts: list[tuple[str, ElementContext]] = []

    def add(self, text: str) -> None:
        if not (context := self.stack[-1][1]).unseen:
            self.parts.append(
                (_decode_entities(text) if "&" in text else text, context)
            )

    def open(self, tag: str, attributes: str) -> None:
        self._separate(tag)
        while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][0], ()):
            self._pop()
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        # Skip inline elements without attributes: they carry no hints and are often left unclosed.
        if (
            attributes
            or tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self.open_tags[tag]
        ):
            context = _derive_child_context(
                self.stack[-1][1], tag, attributes, next(self.numbers)
            )
            self.stack.append((tag, context))
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._separate(tag)
        while self.open_tags[tag] and self._pop() != tag:
            pass

    def _separate(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self.parts:
            self.end_block()
        elif tag == "br":
            self.add(" ")

    def _pop(self) -> str:
        tag, _ = self.stack.pop()
        self.open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        parts, self.parts = self.parts, []
        if words := "".join([text for text, _ in parts]).split():
            lengths = [len(text.strip()) for text, _ in parts]
            link_chars = sum(
                length for length, (_, context) in zip(lengths, parts) if context.link
            )
            contexts = (
                context for length, (_, context) in zip(lengths, parts) if length
            )
            context = max(contexts, key=lambda ctx: ctx.trust)
            self.blocks.append(
                Block(" ".join(words), len(words), link_chars / sum(lengths), context)
            )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight digits.

    Python refuses to parse integers with thousands of digits, and eight already exceed Unicode's range.
    """
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )

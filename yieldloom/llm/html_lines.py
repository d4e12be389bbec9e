"""Parse HTML into lines of visible text, one per block, annotated with their position in the DOM."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Element names from the HTML standard, grouped by how they are rendered or parsed.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Block elements that divide a page into regions, as opposed to the paragraphs, lists and figures within a region.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
# A start tag implicitly closes an open element of the same group.
SIBLING_TAG_GROUPS = {
    "li": "li",
    "dd": "dt",
    "dt": "dt",
    "td": "td",
    "th": "td",
    "tr": "tr",
    "option": "option",
    "a": "a",
}

# Tags, ARIA roles and class name tokens that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)
COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commenti comments kommentar kommentare reacties "
    "replies".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related search share sidebar social sponsor sponsored subscribe".split()
)
# Tokens that only describe an element's layout or position.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form icons inline inner item left "
    "links list main page panel post posts primary reader right secondary section site slot text top user widget wrap "
    "wrapper".split()
)
SENTENCE_ENDS = tuple(".!?…。！？")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Names such as "has-sidebar" and "tag-social" describe an element's content or state, not its purpose.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|with|no|and|tag|category)[-_]\S+")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in UNRENDERED_TAGS
}
# Python rejects integer strings with thousands of digits, so numeric character references are truncated to the
# digits that can affect the result.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Line(NamedTuple):
    """The text of one block, with its structural metadata.

    ``path`` is a checksum of the block's tag path and is comparable across pages. Within a page, lines share a
    ``slot`` if their CSS classes also match. ``box`` is the id of the nearest enclosing container, ``depth`` is
    that container's nesting depth, and ``shared_depth`` is the number of ancestors shared with the previous line.

    The last four fields are hints from the markup. ``article`` is the id of the enclosing article element and
    ``furniture`` that of the enclosing boilerplate element, such as a menu or advert; 0 means none. ``is_suspect``
    is set if an ancestor's class, role or id contains a boilerplate token, which alone is not conclusive.
    """

    text: str
    path: int
    slot: int
    box: int
    depth: int
    shared_depth: int
    is_heading: bool
    is_headline: bool
    is_link: bool
    article: int = 0
    furniture: int = 0
    in_main: bool = False
    is_suspect: bool = False

    def unmarked(self) -> "Line":
        return self._replace(**self._field_defaults)


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    block_depth: int = 0
    path: int = 0
    slot: int = 0
    box: int = 0
    box_depth: int = 0
    article: int = 0
    furniture: int = 0
    in_main: bool = False
    is_suspect: bool = False
    in_header: bool = False
    in_link: bool = False


class _Hints(NamedTuple):
    classes: str
    is_furniture: bool
    is_suspect: bool
    is_header: bool
    is_article: bool
    is_main: bool


def parse_text_lines(html: str) -> list[Line]:
    """Return a page's lines in document order, with HTML entities decoded and whitespace collapsed.

    Accepts any input: unclosed elements are closed as a browser would close them, and unmatched end tags are ignored.
    """
    parser, pos = _LineParser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if tag in BLOCK_TAGS or tag == "br":
            parser.end_line()
        if match[1]:
            parser.close(tag)
        elif tag in UNRENDERED_TAGS and not match[3].endswith("/"):
            closing_match = _CLOSING_TAG_PATTERNS[tag].search(html, pos)
            if tag == "title" and not parser.title:
                parser.title = " ".join(
                    _decode_entities(html[pos : closing_match.start()]).split()
                )
            pos = closing_match.end()
        elif (
            tag
            and tag not in VOID_TAGS
            and (tag in BLOCK_TAGS or tag == "a" or not match[3].endswith("/"))
        ):
            parser.open(tag, match[3])
    parser.add_text(html[pos:])
    parser.end_line()
    return _unmark_page_wrappers(parser.lines)


class _LineParser:
    """Tracks the stack of open elements and collects the text between block boundaries."""

    def __init__(self):
        self.title = ""
        self.lines: list[Line] = []
        self._stack, self._open = [_Element()], Counter()
        self._slots: dict[tuple, int] = {}
        self._parts: list[tuple[str, _Element]] = []
        self._n_elements = self._shared_depth = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._stack[-1].block == "p":
            self.close("p")
        if tag == "tr" and self._stack[-1].block in ("td", "th"):
            self.close(self._stack[-1].block)
        sibling = self._stack[-1].block if tag in BLOCK_TAGS else self._stack[-1].tag
        if tag in SIBLING_TAG_GROUPS and SIBLING_TAG_GROUPS[
            tag
        ] == SIBLING_TAG_GROUPS.get(sibling):
            self.close(sibling)

        # Ignore attributes inside code blocks, where class names come from a syntax highlighter.
        hints = _get_element_hints(
            tag, "" if self._open["pre"] or self._open["code"] else attributes
        )
        parent = self._stack[-1]
        is_block = tag in BLOCK_TAGS
        self._n_elements += 1
        # Per the HTML standard, a nested article is a comment on the outer article.
        is_comment = tag == "article" and self._open["article"]
        is_site_header = hints.is_header and not (parent.article or parent.in_main)
        slot_key = (parent.slot, tag, hints.classes)
        inherited_boilerplate = 0 if hints.is_main else parent.furniture
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag,
                block=tag if is_block else parent.block,
                block_depth=len(self._stack) if is_block else parent.block_depth,
                path=crc32(tag.encode(), parent.path) if is_block else parent.path,
                slot=(
                    self._slots.setdefault(slot_key, self._n_elements)
                    if is_block
                    else parent.slot
                ),
                box=self._n_elements if tag in CONTAINER_TAGS else parent.box,
                box_depth=(
                    len(self._stack) if tag in CONTAINER_TAGS else parent.box_depth
                ),
                article=parent.article or self._n_elements * hints.is_article,
                furniture=(
                    self._n_elements
                    if hints.is_furniture or is_comment or is_site_header
                    else inherited_boilerplate
                ),
                in_main=parent.in_main or hints.is_main,
                is_suspect=(parent.is_suspect or (is_block and hints.is_suspect))
                and not hints.is_main,
                in_header=parent.in_header or hints.is_header,
                in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            )
        )

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._stack) - 1)

    def add_text(self, text: str) -> None:
        if text:
            self._parts.append((_decode_entities(text), self._stack[-1]))

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        visible_elements = [element for text, element in parts if text.strip()]
        if not visible_elements:
            return
        # Drop inline boilerplate, such as a button, from a line that also contains other text.
        element = min(visible_elements, key=lambda node: node.furniture)
        parts = [
            (text, node) for text, node in parts if node.furniture <= element.furniture
        ]
        text = " ".join("".join(text for text, _ in parts).split())
        non_link_length = sum(
            len(text.strip(" \t\r\n|·•›»/,-"))
            for text, node in parts
            if not node.in_link
        )
        is_link = non_link_length < len(text) / 4 and any(
            node.in_link for node in visible_elements
        )
        is_heading = element.block in HEADING_TAGS
        matches_title = (
            is_heading and 2 * len(text) > len(self.title) and text in self.title
        )
        # In an article's header, headings and sentences count as content, but bylines and dates do not.
        is_byline = element.in_header and not (
            is_heading or text.rstrip("\"'’”»)").endswith(SENTENCE_ENDS)
        )
        position_fields = (
            element.path,
            element.slot,
            element.box,
            element.box_depth,
            self._shared_depth,
        )
        hint_fields = (
            element.article,
            -1 if is_byline else element.furniture,
            element.in_main,
            element.is_suspect,
        )
        self.lines.append(
            Line(
                text,
                *position_fields,
                is_heading,
                element.block == "h1" or matches_title,
                is_link,
                *hint_fields,
            )
        )
        self._shared_depth = element.block_depth


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=4_096)
def _get_element_hints(tag: str, attributes: str) -> _Hints:
    """Infer an element's purpose from its tag and attributes."""
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # A section's id is usually generated from its heading, and page-level classes describe the whole page.
    is_anchor = tag == "section" and attr_values.get("id") not in COMMENT_WORDS
    hint_attrs = (
        ()
        if tag in HEADING_TAGS or tag in ("html", "body", "main")
        else ("class", "role", "id")[: 3 - is_anchor]
    )
    hint_text = _DESCRIPTIVE_NAME_PATTERN.sub(
        "", " ".join(attr_values.get(attr, "") for attr in hint_attrs)
    )
    token_sets = [set(re.findall("[a-z]+", name)) for name in hint_text.split()]
    suspect_token_sets = [tokens for tokens in token_sets if tokens & BOILERPLATE_WORDS]
    all_tokens = set().union(*token_sets)
    style = attr_values.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    has_boilerplate_name = any(
        tokens - LAYOUT_WORDS <= BOILERPLATE_WORDS for tokens in suspect_token_sets
    )
    return _Hints(
        classes=attr_values.get("class", ""),
        is_furniture=tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_name,
        is_suspect=bool(suspect_token_sets),
        is_header=tag == "header"
        or (
            "header" in all_tokens
            and all_tokens.isdisjoint(("article", "entry", "post"))
        ),
        is_article=tag == "article" or attr_values.get("role") == "article",
        is_main=tag == "main" or attr_values.get("role") == "main",
    )


def _unmark_page_wrappers(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate marker for elements that only wrap the page.

    A wrapper contains either a headline and most of the text, or an article's headline on a page where all
    article text is marked as boilerplate.
    """
    candidate_ids = {line.furniture for line in lines if line.is_headline} - {0}
    if not candidate_ids:
        return lines
    text_lengths = Counter()
    for line in lines:
        text_lengths[line.furniture] += len(line.text)
    wrapper_ids = {
        element_id
        for element_id in candidate_ids
        if 2 * text_lengths[element_id] > text_lengths.total()
    }
    if not any(line.article and not line.furniture for line in lines):
        wrapper_ids |= {
            line.furniture for line in lines if line.is_headline and line.article
        }
    return [
        line._replace(furniture=0) if line.furniture in wrapper_ids else line
        for line in lines
    ]

"""Linear-time extraction of text lines from HTML, tolerant of malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Void elements, block elements (which start a new line), and elements implicitly closed by a sibling's start tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo promotion related replies reply responses share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords inside names with no separator, such as "commentlist" or "mainmenu".
_BOILERPLATE_STEM = re.compile(
    r"advert|breadcrumb|comment(?!a[rt])|cookie|footer|newsletter|sidebar|sponsor|(?:menu|nav)$|^ad(?:box|slot|unit)"
)
# An element named with both layout and content words, such as "content-sidebar-wrap", may wrap the article.
_LAYOUT_WORDS = frozenset("share sharing side sidebar social widget".split())
_CONTENT_WORDS = frozenset("article blog content entry main post story".split())
_MIN_WRAPPED_CHARS = 200
_WHOLE_PAGE_SHARE = 0.9
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Subheadings that introduce reader comments, ads or related links.
_BOILERPLATE_HEADING = re.compile(
    r"""(?:\d+\ )?
    (?: (?:(?:readers?'?|user)\ )?comments? | replies | kommentare | commentaires | comentarios
      | leave\ a\ (?:comment|reply) | related(?:\ (?:articles|links|posts|stories))? | advertisements? | share\ this
    )(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Once closed, its totals include all descendants and ``end`` is the next line number."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    block: "Element | None" = None
    article: "Element | None" = None
    is_furniture: bool = False
    is_header: bool = False
    may_wrap: bool = False
    chars: int = 0
    lines: int = 0
    end: int = 0
    has_headline: bool = False
    has_main: bool = False


class Line(NamedTuple):
    """A line of text with its non-link character count, block element and line number in the page."""

    text: str
    prose_chars: int
    block: Element
    number: int


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's text lines with boilerplate removed, and its elements with parents before children."""
    elements, fragments = _parse(page)
    lines = _extract_content_lines(
        fragments, _find_boilerplate(elements, spare_wrappers=False)
    )
    if not any(
        line.prose_chars and line.block.tag not in HEADING_TAGS for line in lines
    ):
        lines = _extract_content_lines(
            fragments, _find_boilerplate(elements, spare_wrappers=True)
        )
    return lines, elements


class _TextFragment(NamedTuple):
    text: str
    in_link: bool
    element: Element


def _find_boilerplate(elements: list[Element], spare_wrappers: bool) -> set[Element]:
    """Return the boilerplate elements. With ``spare_wrappers``, exclude those that may contain the article."""
    boilerplate = set()
    for element in elements[1:]:
        # Some sites wrap the whole page in a form, or name the wrapper after a sidebar that it also contains.
        wraps_page = element.has_main or (
            element.has_headline and 2 * element.chars > elements[0].chars
        )
        wraps_page |= element.has_headline and element.tag == "article"
        wraps_page |= spare_wrappers and _may_contain_article(element, elements[0])
        in_article = element.article or (
            element.has_headline and element.parent.tag not in ("", "html", "body")
        )
        is_flagged = element.is_furniture or (element.is_header and not in_article)
        if element.parent in boilerplate or (
            is_flagged and not (wraps_page and element.lines > 1)
        ):
            boilerplate.add(element)
    return boilerplate


def _may_contain_article(element: Element, root: Element) -> bool:
    is_whole_page = (
        element.tag == "form" and element.chars >= _WHOLE_PAGE_SHARE * root.chars
    )
    return (element.may_wrap or is_whole_page) and element.chars >= _MIN_WRAPPED_CHARS


def _extract_content_lines(
    fragments: list[list[_TextFragment]], boilerplate: set[Element]
) -> list[Line]:
    lines = []
    for line_number, line in enumerate(fragments):
        content = [fragment for fragment in line if fragment.element not in boilerplate]
        if text := " ".join("".join(fragment.text for fragment in content).split()):
            link_chars = sum(
                len(fragment.text.strip()) for fragment in content if fragment.in_link
            )
            lines.append(
                Line(
                    text,
                    max(0, len(text) - link_chars),
                    content[0].element.block,
                    line_number,
                )
            )
    return list(_skip_boilerplate_sections(lines))


def _skip_boilerplate_sections(lines: list[Line]) -> Iterator[Line]:
    """Skip sections that start with a boilerplate heading such as "3 comments".

    A section runs to the end of its container or to the next heading of the same or a higher level.
    """
    heading_tag, section_end = "", 0
    for line in lines:
        block = line.block
        if line.number < section_end and not (
            block.tag in HEADING_TAGS and block.tag <= heading_tag
        ):
            continue
        if block.tag in HEADING_TAGS[1:] and _BOILERPLATE_HEADING.fullmatch(line.text):
            container = (
                block.parent
                if block.parent.lines > 1
                else block.parent.parent or block.parent
            )
            heading_tag = block.tag
            section_end = container.end
        else:
            section_end = 0
            yield line


class _PageBuilder:
    """Builds the element tree from a page's tags, tracking open elements and the text fragments of each line."""

    def __init__(self) -> None:
        self.current = Element("")
        self.current.block = self.current
        self.elements = [self.current]
        self.lines: list[list[_TextFragment]] = [[]]
        self._open: Counter[str] = Counter()

    def add_text(self, raw: str) -> None:
        text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        if self.lines[-1] or text.strip():
            self.current.lines += not self.lines[-1]
            self.current.chars += 0 if self._open["a"] else len(text)
            self.lines[-1].append(
                _TextFragment(text, self._open["a"] > 0, self.current)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in _BLOCK_TAGS and self.current.block.tag == "p":
            self.close("p")
        ends_row = tag == "tr" and self.current.block.tag in ("td", "th")
        if ends_row or (
            tag in _IMPLICITLY_CLOSED_TAGS
            and tag in (self.current.tag, self.current.block.tag)
        ):
            self.close(tag)
        self.current = _new_element(tag, attributes, self.current)
        self.elements.append(self.current)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif self.current is self.current.block:
            return
        if self._open[tag]:
            while self.close_current().tag != tag and (
                tag in _BLOCK_TAGS or self.current is not self.current.block
            ):
                pass

    def close_current(self) -> Element:
        closed, parent = self.current, self.current.parent
        closed.end = parent.end = len(self.lines) - (not self.lines[-1])
        parent.chars += closed.chars
        parent.lines += closed.lines
        parent.has_headline |= closed.has_headline
        parent.has_main |= closed.has_main
        self._open[closed.tag] -= 1
        self.current = parent
        return closed

    def _end_line(self) -> None:
        if self.lines[-1]:
            self.lines.append([])


def _parse(page: str) -> tuple[list[Element], list[list[_TextFragment]]]:
    builder, pos = _PageBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["attributes"])
    builder.add_text(page[pos:])
    while builder.current.parent:
        builder.close_current()
    return builder.elements, builder.lines


def _new_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(
        tag, parent, is_furniture=tag in _BOILERPLATE_TAGS, is_header=tag == "header"
    )
    element.has_headline, element.has_main = tag == "h1", tag == "main"
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.article = element if tag == "article" else parent.article
    if attribute_text:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        element.classes = attributes.get("class", "")
        element.is_furniture |= bool(
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or (tag in _BLOCK_TAGS and attributes.get("aria-hidden") == "true")
            or _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        tokens = set() if tag in ("html", "body") else _extract_name_tokens(attributes)
        flagged = {
            token
            for token in tokens
            if token in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(token)
        }
        element.has_main |= attributes.get("role") == "main"
        element.is_header |= "header" in tokens
        element.may_wrap |= (
            not element.is_furniture
            and flagged <= _LAYOUT_WORDS
            and bool(tokens & _CONTENT_WORDS)
        )
        element.is_furniture |= bool(flagged)
    return element


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Tokenize an element's identifying attributes. ARIA labels over two words are treated as prose and ignored."""
    names = [
        name
        for key in ("class", "id", "itemprop")
        for name in attributes.get(key, "").split()
    ]
    if len(label := attributes.get("aria-label", "").split()) <= 2:
        names += label
    token_sets = ({part.lower() for part in _NAME_PART.findall(name)} for name in names)
    return {
        token
        for tokens in token_sets
        if not tokens & _MODIFIER_WORDS
        for token in tokens
    }

"""Extract visible text blocks from an HTML page and classify them by their markup.

The standard library's parser raises on some malformed pages and takes quadratic time on others, so tags are matched
with a single non-backtracking regex.
"""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

# Page zones, from least to most likely to contain the article. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|template)(?![\w:-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][\w:-]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Skip classes such as "has-sidebar", which describe neighboring content rather than the element itself.
_LABEL_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with)[-_]\S*|(?<![a-z0-9])([a-z]+)\d?(?![a-z0-9])"
)

# Outside an article, a block whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.6
# Inline tags do not end a block, void tags have no end tag, and implicitly closed tags end at the next same-name tag.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Maximum number of elements cached across pages, and maximum length of a cached element's attribute string.
_REMEMBERED, _REMEMBERED_LENGTH = 8192, 256

ElementResolver = Callable[[str, str, int, int], tuple[int, int]]


def make_cached_element_resolver() -> ElementResolver:
    """Return a cached ``place`` resolver for ``text_blocks`` to avoid reparsing template elements on every page."""
    cached_resolver = lru_cache(_REMEMBERED)(_place)

    def resolve_element(
        name: str, attributes: str, zone: int, slot: int
    ) -> tuple[int, int]:
        return (cached_resolver if len(attributes) <= _REMEMBERED_LENGTH else _place)(
            name, attributes, zone, slot
        )

    return resolve_element


def text_blocks(
    page: str, place: ElementResolver | None = None
) -> list[tuple[int, int, str]]:
    """Return each block's zone, slot and text in document order. The slot hashes its enclosing tags and classes."""
    blocks, fragments, link_fragments, place = [], [], [], place or _place
    element_stack = [("", UNMARKED, 0)]
    open_tag_counts = defaultdict(int)
    in_link = False

    def flush_block() -> None:
        if not fragments:
            return
        if text := b" ".join("".join(fragments).encode().split()).decode():
            _, zone, slot = element_stack[-1]
            is_menu = zone != ARTICLE and sum(
                len(fragment.strip()) for fragment in link_fragments
            ) > _MENU_LINK_DENSITY * len(text)
            blocks.append((FURNITURE if is_menu else zone, slot, text))
        fragments.clear()
        link_fragments.clear()

    def close_element(name: str) -> None:
        flush_block()
        closed_tag = None
        while open_tag_counts[name] and closed_tag != name:
            closed_tag = element_stack.pop()[0]
            open_tag_counts[closed_tag] -= 1

    def open_element(name: str, attributes: str) -> None:
        if name not in _VOID_TAGS and not attributes.endswith("/"):
            flush_block()
            element_stack.append(
                (name, *place(name, attributes, *element_stack[-1][1:]))
            )
            open_tag_counts[name] += 1

    parts = [*_MARKUP_PATTERN.split(page), None, None, None, None]
    for text, is_end_tag, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text:
            fragments.append(
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if in_link:
                link_fragments.append(fragments[-1])
        if not name:
            continue
        name = name.lower()
        in_link = not is_end_tag if name == "a" else in_link and name in _INLINE_TAGS
        if name == "br":
            fragments.append(" ")
        elif is_end_tag:
            if name not in _INLINE_TAGS or open_tag_counts[name]:
                close_element(name)
        elif name not in _INLINE_TAGS:
            close_element("p")
            if name in _IMPLICITLY_CLOSED_TAGS and element_stack[-1][0] == name:
                close_element(name)
            open_element(name, attributes)
        # In syntax-highlighted code, a class such as "comment" marks content rather than boilerplate.
        elif (
            attributes
            and not open_tag_counts["pre"]
            and place(name, attributes, ARTICLE, 0)[0] == FURNITURE
        ):
            open_element(name, attributes)
    flush_block()
    return blocks


def _place(name: str, attributes: str, zone: int, slot: int) -> tuple[int, int]:
    """Resolve an element's zone and slot, given those of its parent."""
    attribute_values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    slot = zlib.crc32(f"{name}.{attribute_values.get('class', '')}".encode(), slot)
    if name in ("html", "body"):
        return UNMARKED, 0
    if name == "main" or attribute_values.get("role") == "main":
        return max(zone, MAIN), slot

    boilerplate_markers = {name} & _BOILERPLATE_TAGS
    if attribute_values:
        labels = " ".join(
            attribute_values.get(key, "") for key in ("class", "id", "role")
        )
        boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
            _LABEL_WORD_PATTERN.findall(labels)
        )
    if zone == ARTICLE:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    is_hidden = "hidden" in attribute_values or "display:none" in attribute_values.get(
        "style", ""
    ).replace(" ", "")
    if zone == FURNITURE or boilerplate_markers or is_hidden:
        return FURNITURE, slot
    return ARTICLE if name == "article" else zone, slot

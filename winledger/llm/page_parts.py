"""Markup heuristics that separate the article content of a single page from the surrounding boilerplate.

These cover what frequency-based template detection misses: ads and comments that vary by page, and low-volume hosts.
"""

import re
from collections import Counter
from collections.abc import Mapping

from winledger.llm.markup import BLOCK_TAGS, Element, ParsedPage

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as 'has-comments' or 'tag-social' describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags, ARIA roles, and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Class/id keywords that identify an article header rather than a site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_LINK_DENSITY_THRESHOLD = 0.7


def _parse_attributes(element: Element) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(element.attributes)
    }


def is_article(element: Element) -> bool:
    return element.tag == "article" or "articleBody" in element.attributes


def _is_main(element: Element) -> bool:
    return (
        element.tag == "main"
        or "main" in element.attributes
        and _parse_attributes(element).get("role") == "main"
    )


def is_boilerplate(element: Element, page: ParsedPage, in_article: bool) -> bool:
    """Return whether an element is hidden or is a menu, header, footer, sidebar, notice, ad, form or comment."""
    # Keep layout wrappers, which may be forms or be named after a sidebar they contain.
    is_most_of_page = 2 * element.characters > page.root.characters
    wraps_article = (
        element.has_main
        or element.has_headline
        and (is_most_of_page or is_article(element))
    )
    if wraps_article or element.tag in ("html", "body"):
        return False
    name_tokens = set()
    if element.attributes:
        attributes = _parse_attributes(element)
        class_and_id = _QUALIFIER_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        name_tokens = set(map(str.lower, _NAME_PART_PATTERN.findall(class_and_id)))
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
    if element.tag in _BOILERPLATE_TAGS or not name_tokens.isdisjoint(
        _BOILERPLATE_KEYWORDS
    ):
        return True
    if in_article:
        return False
    if element.tag == "header" or "header" in name_tokens:
        return element.parent.tag != "main" and name_tokens.isdisjoint(
            _ARTICLE_KEYWORDS
        )
    is_mostly_links = (
        element.links > 1
        and element.link_characters >= _LINK_DENSITY_THRESHOLD * element.characters
    )
    return is_mostly_links and element.tag in BLOCK_TAGS and not element.has_headline


def _find_content_container(
    scope: Element, remaining_chars: Mapping[Element, int]
) -> Element:
    """Return the smallest element containing the longest run of paragraphs and its heading, or ``scope`` if none."""
    candidates = [element for element in remaining_chars if scope.holds(element)]
    direct_chars = Counter()
    for container in (element for element in candidates if element.has_blocks):
        direct_chars[container] += remaining_chars[container]
        direct_chars[container.parent] -= remaining_chars[container]
    container = max(candidates, key=direct_chars.__getitem__)
    for tag in ("h1", "h2"):
        if headings := [
            element
            for element in candidates
            if element.tag == tag and element.start < container.end
        ]:
            while not container.holds(headings[-1] if tag == "h1" else headings[0]):
                container = container.parent
            return container
    return scope


def find_article_elements(
    page: ParsedPage, remaining_chars: Mapping[Element, int]
) -> list[Element]:
    """Return the elements that contain the article, given the character count of each element left after pruning.

    Prefer article elements with a headline, then those without one if they are too long to be teasers. Otherwise
    fall back to the container with the heading and the most paragraph text, within the main element if there is one.
    """
    headlines = [element for element in remaining_chars if element.tag == "h1"]
    total_chars = remaining_chars[page.root]
    articles = [
        element
        for element, chars in remaining_chars.items()
        if chars and is_article(element)
    ]
    if articles_with_headline := [
        element for element in articles if element.has_headline
    ]:
        return articles_with_headline
    if articles and 3 * sum(map(remaining_chars.get, articles)) >= total_chars:
        return articles + headlines
    main_elements = (
        element
        for element, chars in remaining_chars.items()
        if _is_main(element) and 3 * chars >= total_chars
    )
    container = _find_content_container(next(main_elements, page.root), remaining_chars)
    containers = [container]
    if container.attributes or container.tag == "section":
        # An article may continue in sibling containers with the same tag and attributes.
        containers = [
            e
            for e in remaining_chars
            if (e.parent, e.tag, e.attributes)
            == (container.parent, container.tag, container.attributes)
        ]
    return containers if container.has_headline else containers + headlines

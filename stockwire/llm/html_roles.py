"""Classify an HTML element's role in the page from its tag and its class, id and role attributes."""

import re
from enum import Enum, auto
from itertools import takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header login masthead menu modal nav navigation newsletter notice "
    "pager pagination popup promo related replies reply respond share sidebar signup social "
    "sponsor sponsored subscribe toolbar widget"
).split()
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Prefixes and suffixes that may be attached to a boilerplate keyword: `topnav`, `commentlist`.
_POSITION_PREFIXES = "bottom left main page right side site sub top".split()
_CONTAINER_SUFFIXES = (
    "area bar block box container form links list section slot wrap wrapper".split()
)
# Tokens after one of these do not describe the element itself: `has-sidebar`, `tag-cookies`.
_QUALIFIERS = frozenset("category has no tag with without".split())

_BOILERPLATE_PATTERN = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (_POSITION_PREFIXES, _BOILERPLATE_WORDS, _CONTAINER_SUFFIXES))
    )
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Role(Enum):
    """The structural role of an element.

    A `HEADER` may contain the headline. A `FORM` or `NAMED_FRAME` may just wrap the whole page.
    """

    PLAIN = auto()
    ARTICLE = auto()
    FRAME = auto()
    HEADER = auto()
    FORM = auto()
    NAMED_FRAME = auto()


def classify_element(tag: str, attributes: dict[str, str | None]) -> Role:
    """Return an element's role based only on its own tag and attributes."""
    if tag == "form":
        return Role.FORM
    if tag in _BOILERPLATE_TAGS:
        return Role.FRAME
    tokens = _extract_name_tokens(tag, attributes)
    boilerplate_words = {
        match[1] for match in map(_BOILERPLATE_PATTERN.fullmatch, tokens) if match
    }
    if tag == "header":
        return Role.HEADER if boilerplate_words <= {"header"} else Role.FRAME
    is_article = tag in _ARTICLE_TAGS or not tokens.isdisjoint(_ARTICLE_WORDS)
    if boilerplate_words:
        return (
            Role.HEADER
            if is_article and boilerplate_words == {"header"}
            else Role.NAMED_FRAME
        )
    return Role.ARTICLE if is_article else Role.PLAIN


def _extract_name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the lowercase tokens in an element's class, id and role attributes.

    Skips page-level elements, whose classes only describe layout, and heading IDs, which repeat the
    heading text.
    """
    tokens = set()
    if attributes and tag not in ("html", "body", "main"):
        for key in ("class", "role") if tag in HEADINGS else ("class", "id", "role"):
            for name in (attributes.get(key) or "").split():
                parts = map(str.lower, _NAME_TOKEN_PATTERN.findall(name))
                tokens.update(takewhile(lambda token: token not in _QUALIFIERS, parts))
    return tokens

"""Boilerplate hints derived from an HTML element's tag, role, class and id.

Only landmarks and hidden elements are excluded on markup alone. A class or id is just a hint, since authors also name
sections after their topics and wrappers after content adjacent to the article. ``tillworth.llm.articles`` weighs the
hint against the text.
"""

import re
from enum import Enum, auto


class Hint(Enum):
    """The kind of evidence that an element is boilerplate rather than article content."""

    # The class or id may just describe the topic, e.g. <section id="related-work">.
    TOPICAL = auto()
    # An ambiguous class or id with no other sign of being a section, e.g. <div class="share-this-story">.
    DOUBTFUL = auto()
    # May enclose the whole article, e.g. a form or <div class="content-sidebar-wrap">.
    WRAPPER = auto()
    # The class or id indicates boilerplate, e.g. <div id="commentList">.
    FURNITURE = auto()
    # A landmark such as <nav>, or a hidden element.
    BARRED = auto()


def names(text: str) -> frozenset[str]:
    """Parse a whitespace-separated list into a set."""
    return frozenset(text.split())


# HTML elements and ARIA roles, grouped by their function in a page's text.
HEADINGS = names("h1 h2 h3 h4 h5 h6")
PROSE = HEADINGS | names(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr th td"
)
_EXCLUDED_TAGS = names(
    "nav aside footer menu dialog button select label svg canvas object audio video"
)
_EXCLUDED_ROLES = names(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert"
)

# Class and id keywords: standard boilerplate terms, terms that are also everyday words, terms for the article
# and its containers, and terms that only describe layout or position.
_BOILERPLATE_WORDS = names(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar breadcrumb breadcrumbs "
    "pagination masthead footer sidebar cookie cookies popup newsletter subscribe comment comments"
)
_AMBIGUOUS_WORDS = names(
    "banner navigation menu widget related share social consent notice alert dialog modal search"
)
_ARTICLE_WORDS = names("article entry post story")
_CONTENT_WORDS = _ARTICLE_WORDS | names("content layout main page")
_LAYOUT_WORDS = _CONTENT_WORDS | names(
    "area bar block bottom box buttons container inner item left links list panel posts right section site slot top "
    "wrap wrapper"
)

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTE = re.compile(r"(?:class|id|role|style|type)\s*=|hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as has-sidebar or page-with-ads describes the layout around the article, not a part of it.
_MODIFIER_WORDS = names("has with no tag category")


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a start tag's attributes, returning an empty dict if none of them could produce a hint."""
    if not text or not _HINT_ATTRIBUTE.search(text):
        return {}
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def classify_element(
    tag: str, attributes: dict[str, str], in_content: bool, in_code: bool
) -> Hint | None:
    """Return an element's boilerplate hint, if any.

    A header inside the main content belongs to the article. Classes and ids inside code are syntax highlighting.
    """
    if tag in _EXCLUDED_TAGS or tag == "header" and not in_content:
        return Hint.BARRED
    if not attributes:
        return Hint.WRAPPER if tag == "form" else None
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).lower().replace(" ", "")
    if is_hidden or attributes.get("role", "").lower() in _EXCLUDED_ROLES:
        return Hint.BARRED
    if in_code or tag in ("html", "body", "main"):
        return None
    class_words = [_name_words(name) for name in attributes.get("class", "").split()]
    # Ignore a heading's id, which is only a link anchor.
    id_words = [] if tag in HEADINGS else _name_words(attributes.get("id", ""))
    return _classify_by_names(tag, class_words, id_words, in_content) or (
        Hint.WRAPPER if tag == "form" else None
    )


def _classify_by_names(
    tag: str, class_words: list[list[str]], id_words: list[str], in_content: bool
) -> Hint | None:
    all_names = [name for name in (*class_words, id_words) if name]
    is_content = in_content or any(
        _ARTICLE_WORDS.intersection(name) for name in all_names
    )
    strong_keywords = (
        _BOILERPLATE_WORDS if is_content else _BOILERPLATE_WORDS | {"header"}
    )
    keywords = strong_keywords | _AMBIGUOUS_WORDS
    matches = [name for name in all_names if not keywords.isdisjoint(name)]

    def is_boilerplate(name: list[str]) -> bool:
        """Return whether a name is unambiguously boilerplate. A section id may be a title slug, e.g. ad-hoc-joins."""
        is_title = (
            name is id_words and tag == "section" and name[-1] not in strong_keywords
        )
        return (keywords | _LAYOUT_WORDS).issuperset(name) or not (
            strong_keywords.isdisjoint(name) or is_title
        )

    if any(map(is_boilerplate, matches)):
        # The last word determines a name's meaning: post-comments holds comments, but comments-open does not.
        other_names = [name for name in all_names if name[-1] not in keywords]
        may_wrap = any(
            tag == "article" or not _CONTENT_WORDS.isdisjoint(name)
            for name in other_names
        )
        return Hint.WRAPPER if may_wrap else Hint.FURNITURE
    if matches:
        return (
            Hint.TOPICAL
            if matches == [id_words] or tag in PROSE or tag in ("section", "article")
            else Hint.DOUBTFUL
        )
    return None


def _name_words(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return words[
        : next((i for i, word in enumerate(words) if word in _MODIFIER_WORDS), None)
    ]

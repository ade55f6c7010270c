"""Boilerplate signals from an element's class, id and role. The site wrapper makes the final classification."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple

# Keywords for ads, reader comments and other boilerplate; ambiguous words that also occur in section titles; and
# neutral words that carry no signal.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_EXTERNAL_CONTENT_WORDS = ADVERT_WORDS | frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _EXTERNAL_CONTENT_WORDS | frozenset(
    "nav navbar breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar cookie cookies consent popup "
    "modal newsletter subscribe signup login".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "navigation menu header banner copyright aside complementary related share sharing social notice search".split()
)
_WIDGET_WORDS = frozenset(("widget", "widgets"))
_NEUTRAL_WORDS = _WIDGET_WORDS | frozenset(
    "area article articles bar block bottom box buttons container content entry form inner item items left links list "
    "main page panel post posts reader right section site slot stories text top unit user wrap wrapper".split()
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar, tag-social or comments-open describe an element's state or topic rather than its role.
_QUALIFIER = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]|comments[-_](?:open|closed|enabled)$"
)


class BoilerplateLevel(IntEnum):
    """How strongly a name indicates that an element is boilerplate."""

    NONE = 0
    WEAK = 1
    STRONG = 2
    # Unambiguously an ad or comments, whose text varies across pages as much as the main content does.
    CERTAIN = 3


class NameFeatures(NamedTuple):
    words: tuple[str, ...]
    numbered_names: tuple[str, ...]
    suspicion: BoilerplateLevel
    suspect_by_id_only: bool = False


def extract_name_features(classes: str, element_id: str, role: str) -> NameFeatures:
    """Extract the words in an element's names, the names that contain digits, and the highest boilerplate level."""
    sources = ((classes, False), (element_id, True), (role, False))
    names = [(name, is_id) for text, is_id in sources for name in text.split()]
    tokenized_names = [
        (_split_words(name), is_id)
        for name, is_id in names
        if not _QUALIFIER.search(name)
    ]
    levels = [
        (_get_boilerplate_level(set(words), is_id), is_id)
        for words, is_id in tokenized_names
    ]
    return NameFeatures(
        tuple(word for words, _ in tokenized_names for word in words),
        tuple(name for name, _ in names if any(map(str.isdigit, name))),
        max((level for level, _ in levels), default=BoilerplateLevel.NONE),
        all(is_id for level, is_id in levels if level),
    )


def _split_words(name: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(name)]


def _get_boilerplate_level(words: set[str], is_id: bool) -> BoilerplateLevel:
    """Classify a name by its words. Ids are often derived from section titles, so they count less than classes."""
    signal_words = words - _NEUTRAL_WORDS
    has_only_keywords = (
        bool(signal_words) and signal_words <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    )
    has_boilerplate_word = not signal_words.isdisjoint(_BOILERPLATE_WORDS)
    if has_only_keywords and not signal_words.isdisjoint(_EXTERNAL_CONTENT_WORDS):
        return BoilerplateLevel.CERTAIN
    if (
        (has_only_keywords and has_boilerplate_word)
        if is_id
        else (has_only_keywords or has_boilerplate_word)
    ):
        return BoilerplateLevel.STRONG
    return (
        BoilerplateLevel.WEAK
        if has_boilerplate_word or words & (_AMBIGUOUS_WORDS | _WIDGET_WORDS)
        else BoilerplateLevel.NONE
    )

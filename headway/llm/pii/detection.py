"""Detect mentions of PII and secrets in individual texts."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from headway.llm.pii.names import GROUP_OF_NAME, TITLES

# Entity kinds that are compared ignoring separators and ignoring case, respectively.
GROUPED_KINDS = {"phone", "card", "ssn", "iban"}
CASELESS_KINDS = {"email", "ipv6", "given_name", "family_name"}

# Access key prefixes used by common services.
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[oprsu]_|xox[abp]-|[sp]k_(?:live|test)_|sk-"


class Mention(NamedTuple):
    """An entity mention spanning ``start`` to ``end``, with its normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def iban_mod97(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Exclude slice and scope syntax in source code, such as 1::2, which also parses as an address.
    return len(re.findall(r"\w", value)) > 4 and bool(re.search(r"\d", value))


class _Detector(NamedTuple):
    """A regex detector. Group 1 of ``pattern`` is the entity; ``hint`` is a cheaper prefilter."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_BEFORE = r"(?<!\w)(?<![0-9]\.)"
_AFTER = r"(?!\w|\.[0-9])"
_SECRET_ASSIGNMENT = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""

# Earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector("secret", KEY_PREFIX, rf"\b((?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}})"),
    _Detector(
        "secret",
        _SECRET_ASSIGNMENT,
        rf"{_SECRET_ASSIGNMENT}([A-Za-z0-9_+/-]{{8,}}(?:\.[A-Za-z0-9_-]{{8,}})*)",
        lambda value: not value.isalpha() or len(value) >= 24,
    ),
    _Detector("email", "@", r"(?<![\w.+-])([\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        lambda value: iban_mod97(value) == 1,
    ),
    _Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"{_BEFORE}({_OCTET}(?:\.{_OCTET}){{3}}){_AFTER}",
    ),
    _Detector(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)",
        _is_ipv6,
    ),
    _Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        rf"{_BEFORE}([0-9]{{13,19}}|[0-9]{{4}}([ -])[0-9]{{4}}\2[0-9]{{4}}\2[0-9]{{4}}"
        rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_AFTER}",
        # Accept any 16 digits: a mistyped card number still leaks most of the real one.
        lambda value: len(value) == 16 or value[0] in "3456" and passes_luhn(value),
    ),
    _Detector(
        "ssn",
        "-[0-9]{2}-[0-9]{4}",
        rf"{_BEFORE}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_AFTER}",
    ),
    # The country code is not captured, so a number is the same entity with or without it.
    _Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        rf"((?:\([0-9]{{3}}\) ?|(?<!\w)[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}){_AFTER}",
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?[0-9]){6,12})(?![0-9])",
    ),
)

_NAME_PREFIXES = "|".join(
    spelling
    for name in (*GROUP_OF_NAME, *TITLES)
    for spelling in (name.title(), name.upper())
)
_NAME_HINT = rf"(?:{_NAME_PREFIXES})\.? \p{{Lu}}"
_WORD = re.compile(r"\b[^\W\d_]{2,}\b")
_NEXT_NAME = re.compile(r"(?: [A-Z]\.)?[ -](?:[OD]['’])?([^\W\d_]{2,})\b")


def may_contain_entities(texts: pa.Array) -> pa.Array:
    """Flag texts that may contain a mention, using a fast prefilter with no false negatives."""
    hints = [_NAME_HINT, *(detector.hint for detector in _DETECTORS)]
    return pc.match_substring_regex(texts, "|".join(hints))


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield the non-overlapping mentions in each text, sorted by position."""
    hints = [*(detector.hint for detector in _DETECTORS), _NAME_HINT]
    hint_masks = [pc.match_substring_regex(texts, hint).to_pylist() for hint in hints]
    for scalar, *hint_matches, has_names in zip(texts, *hint_masks, strict=True):
        text, mentions = scalar.as_py(), []
        for detector, matches_hint in zip(_DETECTORS, hint_matches, strict=True):
            if matches_hint:
                text = _collect_and_mask_matches(detector, text, mentions)
        yield sorted([*mentions, *(_find_name_mentions(text) if has_names else ())])


def _collect_and_mask_matches(
    detector: _Detector, text: str, mentions: list[Mention]
) -> str:
    """Append the detector's matches to ``mentions`` and mask them so later detectors skip them."""

    def record_and_mask(match: re.Match) -> str:
        value = match[1].lower() if detector.kind in CASELESS_KINDS else match[1]
        value = re.sub(r"\W", "", value) if detector.kind in GROUPED_KINDS else value
        if not detector.accepts(value):
            return match[0]
        mentions.append(Mention(*match.span(1), detector.kind, value))
        return "\0" * len(match[0])

    return re.sub(detector.pattern, record_and_mask, text)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find personal names: a title or known given name followed by capitalised words.

    Once a name is found, each capitalised occurrence of its parts in the text counts as a mention.
    """
    capitalised = [word for word in _WORD.finditer(text) if word[0][0].isupper()]
    known_parts = set()
    for first_word in capitalised:
        is_title = first_word[0] in TITLES
        end = first_word.end()
        if not is_title and first_word[0].lower() not in GROUP_OF_NAME:
            continue
        end += is_title and text.startswith(".", end)
        parts = [] if is_title else [first_word[0].lower()]
        while (word := _NEXT_NAME.match(text, end)) and word[1][0].isupper():
            # Stop after the family name unless it is hyphenated.
            if len(parts) >= 2 and parts[-1] not in GROUP_OF_NAME and text[end] != "-":
                break
            parts.append(word[1].lower())
            end = word.end()
        if is_title or len(parts) > 1:
            known_parts.update(parts)
    for word in capitalised:
        if (value := word[0].lower()) in known_parts and word[0] not in TITLES:
            kind = "given_name" if value in GROUP_OF_NAME else "family_name"
            yield Mention(*word.span(), kind, value)

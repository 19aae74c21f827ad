"""Generate format-preserving surrogates for entities from a secret key."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count

from headway.llm.pii.detection import (
    CASELESS_KINDS,
    GROUPED_KINDS,
    KEY_PREFIX,
    iban_mod97,
    passes_luhn,
)
from headway.llm.pii.names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    GROUP_OF_NAME,
)

# After this many collisions, assume the format has too few free values and widen it.
FORMAT_PRESERVING_ATTEMPTS = 6

_Choose = Callable[[Sequence], object]
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def draw_surrogate(secret: str, kind: str, value: str, attempt: int = 0) -> str:
    """Return a deterministic surrogate that cannot be computed without the secret."""
    if kind == "given_name":
        return _substitute_given_name(secret, value)
    seed = _hmac_sha256(secret.encode(), f"{kind}:{attempt}:{value}")
    counter = count()

    def choose(options: Sequence) -> object:
        return options[
            int.from_bytes(_hmac_sha256(seed, str(next(counter)))) % len(options)
        ]

    n_extra = attempt // FORMAT_PRESERVING_ATTEMPTS
    if kind == "ipv4":
        lengths = map(len, value.split("."))
        return ".".join(
            str(choose(range(256) if n_extra else _OCTETS_BY_LENGTH[n]))
            for n in lengths
        )
    if kind == "ipv6":
        return _randomise_characters(value, choose, hexadecimal=True)
    prefix, body, suffix = _split_affixes(kind, value)
    is_hex = kind == "secret" and all(
        character in string.hexdigits for character in body
    )
    surrogate = (
        prefix
        + _randomise_characters(body[:1] * n_extra + body, choose, is_hex)
        + suffix
    )
    if kind == "card" and passes_luhn(value):
        return next(
            filter(passes_luhn, (surrogate[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        return f"{prefix}{98 - iban_mod97(f'{prefix}00{surrogate[4:]}'):02d}{surrogate[4:]}"
    return surrogate


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators or capitalisation to its surrogate."""
    if kind in GROUPED_KINDS:
        characters = iter(surrogate)
        return re.sub(r"\w", lambda _: next(characters), mention) + "".join(characters)
    if kind not in CASELESS_KINDS:
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    case_template = mention.ljust(len(surrogate))
    pairs = zip(surrogate, case_template, strict=False)
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def _hmac_sha256(key: bytes, message: str) -> bytes:
    return hmac.digest(key, message.encode(), "sha256")


def _substitute_given_name(secret: str, name: str) -> str:
    """Map names one-to-one within their script and gender, using a keyed cyclic permutation."""
    names = GIVEN_NAMES[GROUP_OF_NAME[name]]
    permuted = sorted(
        names,
        key=lambda candidate: _hmac_sha256(secret.encode(), f"given_name:{candidate}"),
    )
    return permuted[permuted.index(name) - 1]


def _split_affixes(kind: str, value: str) -> tuple[str, str, str]:
    """Split a value into prefix, body and suffix. The affixes show its type and are preserved."""
    prefix_pattern, suffix_pattern = {
        "secret": (f"(?:(?:{KEY_PREFIX})(?=.{{8}}))?", ""),
        "card": (".", ""),
        "iban": ("..", ""),
        "email": ("", r"\.[^.]+"),
        "family_name": ("", f"(?:(?<=...)(?:{'|'.join(GENDERED_ENDINGS)}))?"),
    }.get(kind, ("", ""))
    return re.fullmatch(f"({prefix_pattern})(.*?)({suffix_pattern})", value).groups()


def _randomise_characters(text: str, choose: _Choose, hexadecimal: bool) -> str:
    """Randomise digits and letters, preserving script, case and vowel/consonant class."""
    replacements = []
    for character in text:
        if character.isdigit():
            options = string.digits
        elif character.isalpha():
            options = "abcdef" if hexadecimal else _similar_letters(character)
        else:
            options = character
        replacements.append(choose(options.upper() if character.isupper() else options))
    return "".join(replacements)


def _similar_letters(letter: str) -> str:
    base = unicodedata.normalize("NFD", letter.lower())[0]
    script = _unicode_script(base)
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        return vowels if base in vowels else consonants
    block = map(chr, range(ord(base) & ~0x7F, (ord(base) | 0x7F) + 1))
    return (
        "".join(
            char for char in block if char.isalpha() and _unicode_script(char) == script
        )
        or base
    )


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]

"""Tokenize texts and build templates with placeholders for numbers, names and units.

Case and punctuation are dropped. "Mary Ann runs 5 km" and "Tom runs twelve miles" both have the
template ``NAME runs NUMBER UNIT``. Each placeholder, or *slot*, keeps a hash of its original value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headway.llm import arrays

WORD, NAME, NUMBER, UNIT = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and money. They count as units only after a number.
_UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years mph kph cent cents dollar dollars euro euros yen percent degree degrees
""".split()
_UNIT_SIGNS = "$€£¥%°"

# Common first words of English sentences and questions; not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given he her his how i if in is it its last let next no now of on she so suppose
    that the their then there these they this to today was we what when where which while who why
    will with you
""".split()

# A number, a unit sign, one character of a script without spaces, or a run of other letters.
_TOKEN = (
    rf"\pN+(?:[.,]\pN+)*|[{_UNIT_SIGNS}\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]"
    r"|(?:[^\PL\p{Han}\p{Hiragana}\p{Katakana}]|\pM)+"
)
_OUTER_PUNCTUATION = "!\"#&'()*,-.:;?[]|"


class TokenSequences(NamedTuple):
    """Flattened symbol sequences for a batch of texts, with per-text offsets in ``bounds``."""

    # The word hash, or the slot type for a placeholder.
    symbols: np.ndarray
    kinds: np.ndarray
    # The hash of each symbol's source text.
    values: np.ndarray
    # Symbol ``i`` covers the tokens ``token_bounds[i]:token_bounds[i + 1]``.
    token_bounds: np.ndarray
    bounds: np.ndarray


def build_token_views(texts: pa.Array) -> tuple[TokenSequences, TokenSequences]:
    """Return the literal tokens, and templates with a slot per unit or run of names or numbers."""
    vocabulary, token_ids, bounds = _tokenize(texts)
    casefolded = pc.replace_substring(pc.utf8_lower(vocabulary), "ß", "ss")
    values = arrays.hash_strings(casefolded)[token_ids]
    literal_bounds = np.arange(len(token_ids) + 1)
    literal = TokenSequences(
        values, np.zeros(len(token_ids), np.int8), values, literal_bounds, bounds
    )

    is_text_start = np.zeros(len(token_ids) + 1, bool)
    is_text_start[bounds] = True
    kinds = _classify_tokens(vocabulary, casefolded)[token_ids]
    previous_kinds = np.where(is_text_start[:-1], WORD, np.roll(kinds, 1))
    kinds[_is_in(casefolded, _UNIT_WORDS)[token_ids] & (previous_kinds == NUMBER)] = (
        UNIT
    )
    is_continuation = (kinds == previous_kinds) & ((kinds == NAME) | (kinds == NUMBER))
    starts = np.flatnonzero(~is_continuation)
    token_bounds = np.append(starts, len(token_ids))
    kinds = kinds[starts]
    values = arrays.sums(values, token_bounds, np.uint64)
    symbols = np.where(kinds == WORD, values, kinds.astype(np.uint64))
    return literal, TokenSequences(
        symbols, kinds, values, token_bounds, np.searchsorted(starts, bounds)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened token ids, and the per-text offsets.

    Each distinct word is processed once, and most only need surrounding punctuation trimmed.
    """
    words, bounds = arrays.split_words(texts)
    encoded = pc.dictionary_encode(words)
    trimmed = pc.ascii_trim(encoded.dictionary, _OUTER_PUNCTUATION)
    needs_regex = pc.or_(
        pc.invert(pc.utf8_is_alpha(trimmed)), _has_wide_characters(trimmed)
    )
    delimited = pc.replace_substring_regex(
        trimmed.filter(needs_regex), f"({_TOKEN})|.", r"\1 "
    )
    vocabulary, token_bounds = arrays.split_words(
        pc.replace_with_mask(trimmed, needs_regex, delimited)
    )
    word_ids = encoded.indices.to_numpy()
    n_tokens = np.diff(token_bounds)[word_ids]
    parent_indices, positions = arrays.explode_indices(n_tokens)
    return (
        vocabulary,
        token_bounds[word_ids[parent_indices]] + positions,
        arrays.lengths_to_offsets(n_tokens)[bounds],
    )


def _has_wide_characters(words: pa.Array) -> pa.Array:
    """Flag words with a UTF-8 character of three or more bytes, as in scripts without spaces."""
    data, bounds = arrays.flatten_bytes(words)
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(data >= 0xE0), bounds)) > 0)


def _classify_tokens(vocabulary: pa.Array, casefolded: pa.Array) -> np.ndarray:
    starts_with_digit = np.asarray(
        pc.utf8_is_digit(pc.utf8_slice_codeunits(vocabulary, 0, 1))
    )
    is_number = starts_with_digit | _is_in(casefolded, _NUMBER_WORDS)
    is_name = np.asarray(pc.utf8_is_title(vocabulary)) & ~_is_in(
        casefolded, _SENTENCE_STARTERS
    )
    conditions = [is_number, _is_in(casefolded, list(_UNIT_SIGNS)), is_name]
    return np.select(conditions, [NUMBER, UNIT, NAME], WORD).astype(np.int8)


def _is_in(words: pa.Array, choices: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(choices, words.type)))

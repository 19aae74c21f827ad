"""Property-based tests of text processing on arbitrary markup, Unicode and synthetic PII."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.decontamination import flag_contamination
from headway.llm.html_extraction import extract_text, main_text
from headway.llm.pii.detection import find_mentions, may_contain_entities
from headway.llm.pii.replacement import replace_personal_data
from headway.llm.pii.surrogates import (
    FORMAT_PRESERVING_ATTEMPTS,
    draw_surrogate,
    match_mention_format,
)
from headway.llm.templates import build_token_views

TAGS = "a article b body br div form h1 header li main nav p script section table td".split()
MARKUP = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad>")
]
MARKUP += ["<![", "<!--", "-->", "<a href>", "&#", "&amp", "<", "word " * 20, "short"]
TEXT_FRAGMENTS = [
    "Dr. ",
    "Mary ",
    "İ",
    "ß",
    "Ǆx",
    "李",
    "٣",
    "²",
    "a@b.",
    "co",
    "+44 ",
    "555-",
    "1.2.",
    "::",
]
TEXT_FRAGMENTS += [
    "0123",
    "4111 ",
    "token=",
    "sk-",
    "(017) ",
    "DE89 3704 0044 0532 0130 00",
    "x@y.İİ",
]
TEXT_FRAGMENTS += [" ", "\n", "km", "$"]

FUZZ_SETTINGS = settings(
    database=None, deadline=None, derandomize=True, max_examples=400
)


def mixed_text_strategy(fragments):
    any_character = st.characters(codec="utf-8")
    return st.lists(
        st.sampled_from(fragments) | any_character, min_size=8, max_size=40
    ).map("".join)


@given(mixed_text_strategy(MARKUP))
@FUZZ_SETTINGS
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    text = extract_text(page)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


@given(
    mixed_text_strategy(TEXT_FRAGMENTS),
    st.sampled_from([0, FORMAT_PRESERVING_ATTEMPTS]),
)
@FUZZ_SETTINGS
def test_every_mention_passes_prefilter_and_gets_surrogate(text, attempt):
    (mentions,), prev_end = find_mentions(pa.array([text])), 0
    for start, end, kind, value in mentions:
        assert (
            prev_end <= start < end
            and may_contain_entities(pa.array([text]))[0].as_py()
        )
        assert match_mention_format(
            text[start:end], kind, draw_surrogate("key", kind, value, attempt)
        )
        prev_end = end


@given(
    st.lists(
        mixed_text_strategy(TEXT_FRAGMENTS) | st.sampled_from(["", None, "..."]),
        min_size=1,
        max_size=3,
    )
)
@FUZZ_SETTINGS
def test_template_is_independent_of_other_texts_in_batch(texts):
    _, batched = build_token_views(pa.array(texts, pa.string()))
    _, single = build_token_views(pa.array(texts[-1:], pa.string()))
    assert batched.symbols[batched.bounds[-2] :].tolist() == single.symbols.tolist()


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(x'FF20') || 'jo@mail.org' AS text"
    )
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert docs.select(main_text("text")).first()[0] == "\ufffd jo@mail.org"
    assert replace_personal_data(docs, "key").first().n_replaced == 1
    assert not flag_contamination(docs, items).first().contaminated

"""Tests for benchmark contamination detection. The questions are synthetic."""

import re
from random import Random

import pyarrow as pa

from headway.llm import decontamination
from headway.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from headway.llm.jobs import benchmark_leaks
from headway.llm.templates import NAME, NUMBER, UNIT, WORD, build_token_views
from headway.sources.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.documents import documents, generate_random_text, read_sample_rows

QUESTION_TEMPLATE = (
    "{a} runs {n} {unit} along the river every morning, while {b} cycles {m} {unit2} through the"
    " park. How much further than {a2} does {b2} travel in a week?"
)


def make_question(a="Mary Ann", b="Tom", n="5", m="12", unit="km", **overrides):
    slots = {
        "a": a,
        "b": b,
        "n": n,
        "m": m,
        "unit": unit,
        "a2": a,
        "b2": b,
        "unit2": unit,
    }
    return QUESTION_TEMPLATE.format(**slots | overrides)


def make_benchmark_df(spark, *items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING")


def test_numbers_names_and_units_become_slots():
    texts = [
        "Mary Ann runs 1,500.5km!",
        None,
        "“Émile” runs twenty-two miles",
        "The mile",
    ]
    _, template = build_token_views(pa.array(texts))
    assert template.kinds.tolist() == [*[NAME, WORD, NUMBER, UNIT] * 2, WORD, WORD]
    assert template.bounds.tolist() == [0, 4, 4, 8, 10]
    assert template.symbols[:4].tolist() == template.symbols[4:8].tolist()


def test_template_match_requires_consistent_slot_substitution(spark):
    contaminated = [
        make_question(),
        make_question().upper(),
        make_question().lower().replace(",", "").replace(" ", "\n "),
        " ".join(make_question().split()[4:18]),
        make_question().replace("morning", "single evening"),
        make_question("Priya", "Jean Luc", "seven", "3.5", "miles"),
        f"{make_question('Ada', 'Bo')} and then {make_question('Bo', 'Ada')}",
    ]
    clean = [
        make_question("Priya", "Omar", "seven", "3.5", "miles", a2="Omar", b2="Priya"),
        make_question("Priya", "Priya", "seven", "3.5", "miles"),
        make_question("Priya", "Omar", "seven", "3.5", "miles", unit2="hours"),
        " ".join(make_question().split()[4:14]),
        " ".join(reversed(make_question().split())),
    ]
    rng = Random(0)
    rows = [
        (n, f"{generate_random_text(rng, 9)} {t} {generate_random_text(rng, 9)}")
        for n, t in enumerate(contaminated + clean)
    ]

    leaks = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, (7, make_question()))
    ).collect()

    assert sorted((row.doc_id, row.item_id) for row in leaks) == [
        (n, 7) for n in range(len(contaminated))
    ]
    match_stats = {row.doc_id: (row.coverage, row.n_verbatim) for row in leaks}
    assert match_stats[0] == (1, 30) and match_stats[5] == (1, 0)


def test_edge_case_rows_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    short = "which bird cannot fly at all"
    chinese = "小明有五个苹果给了小红两个还剩几个"
    items = [
        (1, make_question()),
        (1, make_question()),
        (None, short),
        (2, None),
        (3, ""),
        (4, "yes"),
        (5, chinese),
    ]
    halves = make_question().split(" while ")
    clean = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, "fine"),
        (5, "same id"),
        (7, halves[0]),
    ]
    contaminated = [
        (4, f"{generate_random_text(Random(0), 100_000)} {make_question()}"),
        (None, short),
        (5, make_question()),
        (5, make_question()),
    ]
    docs = documents(spark, [*clean, *contaminated, (6, f"问：{chinese}？")])

    assert_same_rows(
        drop_contaminated(docs, make_benchmark_df(spark, *items)),
        documents(spark, clean),
    )
    flags = flag_contamination(docs, make_benchmark_df(spark, *items)).select(
        "doc_id", "n_items"
    )
    assert_same_rows(
        flags, [*((r[0], 0) for r in clean), *((r[0], 1) for r in contaminated), (6, 1)]
    )


def test_empty_inputs(spark):
    docs = documents(spark, [(1, make_question())])
    assert_same_rows(drop_contaminated(docs, make_benchmark_df(spark)), docs)
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark_df(spark, (1, make_question()))
        ).collect()
        == []
    )


def test_sample_corpus_matches_naive_substring_search(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = [
        normalize(text) for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )

"""Test the generic operators against hand-calculated cases and brute-force results."""

from datetime import datetime
from decimal import Decimal
from itertools import combinations, product
from random import Random

import pytest

from headway.errors import OverlappingBandsError
from headway.functions.arithmetic import basis_points, mean_to_hundredths
from headway.functions.text import clean_text
from headway.inputs import InputTables
from headway.operators.bands import Band, Bands
from headway.operators.chains import find_chain_ends
from headway.operators.components import connected_components
from headway.operators.joins import find_hot_keys, salted_join
from headway.operators.neighbours import find_nearest_neighbours
from headway.operators.sequences import with_previous, with_running_total
from headway.operators.spellings import find_fuzzy_matches
from headway.session import spark_settings
from headway.sources.small import create_small_df
from tests.compare import assert_same_rows
from tests.tables import make_student_rows, score, write_input_tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_progress_matches_hand_calculated_cases(spark, tmp_path):
    scores = [
        # Exactly on target, and 0.01 below target with a prior score at the top of a band.
        *(score(1, 1, 2020, 50), score(2, 1, 2021, 150)),
        *(score(3, 2, 2020, "99.99"), score(4, 2, 2021, "199.98")),
        # A prior score at the lower bound of the next band requires less growth.
        *(score(5, 3, 2020, 100), score(6, 3, 2021, 175)),
        # A gap year leaves the student unpaired.
        *(score(7, 4, 2019, 10), score(8, 4, 2021, 400)),
        # Ties on test time are broken by the highest record ID, not the highest score.
        *(score(9, 5, 2020, 200), score(10, 5, 2021, 300), score(11, 5, 2021, 210)),
        # A later record with a null score does not replace a valid one.
        *(score(12, 6, 2020, 450), score(13, 6, 2021, 450)),
        score(14, 6, 2021, None, tested_at=datetime(2021, 4, 1)),
        # Out-of-range score, null student ID, and an ID missing from the students table.
        *(score(15, 7, 2021, 500), score(16, None, 2021, 1), score(17, 99, 2021, 1)),
    ]
    folder = write_input_tables(
        tmp_path, scores=scores, students=make_student_rows(*range(1, 8))
    )
    progress = InputTables(spark, folder).progress()
    outcomes = progress.filter("school_year = 2021").select("student_id", "met")
    assert dict(outcomes.collect()) == {
        1: True,
        2: False,
        3: True,
        4: None,
        5: False,
        6: True,
    }


def test_band_lookup_handles_many_narrow_bands(spark):
    bands = Bands(Band(n, Decimal(n) / 2, Decimal(n + 1) / 2, -n) for n in range(1000))
    scores = spark.range(-1, 1001).selectExpr("id", "id * 0.5 AS score")
    expected = [(n, n if 0 <= n < 1000 else None) for n in range(-1, 1001)]
    assert_same_rows(scores.select("id", bands.band_of("score")), expected)


def test_nested_band_raises_overlap_error():
    with pytest.raises(OverlappingBandsError):
        Bands([Band(1, 0, 500, 1), Band(2, 600, 700, 1), Band(3, 10, 20, 1)])


@pytest.mark.parametrize(
    ("part", "whole", "rate"),
    [(1, 32, 313), (1, 3, 3333), (0, 0, None), (10**13, 3 * 10**13, 3333)],
)
def test_rates_round_half_up(spark, part, whole, rate):
    counts = create_small_df(spark, [(part, whole)], "part BIGINT, whole BIGINT")
    assert counts.select(basis_points("part", "whole")).first()[0] == rate


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [("0.05", 10, "0.01"), ("-0.05", 10, "-0.01"), ("49999999.99", 10**10, "0.00")],
)
def test_means_round_once_and_away_from_zero(spark, total, count, mean):
    totals = create_small_df(
        spark, [(Decimal(total), count)], "total DECIMAL(28,2), n BIGINT"
    )
    assert totals.select(mean_to_hundredths("total", "n")).first()[0] == Decimal(mean)


def test_clean_text_preserves_accents_and_line_breaks(spark):
    expected = {
        "  JOSE\u0301   Luis ": "josé luis",
        "a\n b\t": "a\n b\t",
        "   ": None,
        None: None,
    }
    df = create_small_df(spark, [(text,) for text in expected], "text STRING")
    assert dict(df.select("text", clean_text("text")).collect()) == expected


@pytest.mark.parametrize("block_size", [2, 1000])
def test_fuzzy_matching_finds_all_pairs_at_any_length(spark, block_size):
    rng, texts = Random(0), set()
    for length in [*range(1, 37), 40, 200]:
        base_chars = rng.choices("abé😀", k=length)
        for _ in range(25):
            chars = list(base_chars)
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "é", "x"])
            texts.add((length, "".join(chars)))
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    ]
    df = create_small_df(spark, texts, "block INT, name STRING").selectExpr(
        "*", f"{block_size} AS n"
    )
    assert_same_rows(find_fuzzy_matches(df, "block", "n", "name"), expected)


@pytest.mark.parametrize("links_per_task", [120, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_task):
    ids = Random(0).sample(range(-5000, 5000), 1000)
    chain = ids[:500]
    star = ids[500:800]
    cycle = ids[800:900]
    paired_ids = ids[900:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node_id) for node_id in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *zip(paired_ids[::2], paired_ids[1::2], strict=True),
        *[(chain[0], None), (star[0], None), (9999, 9999)],
    ]
    edges_df = create_small_df(spark, edges, "x BIGINT, y BIGINT")
    components = {}
    for node, component in connected_components(
        edges_df, "x", "y", links_per_task
    ).collect():
        components.setdefault(component, []).append(node)

    expected = [
        chain,
        star,
        cycle,
        *zip(paired_ids[::2], paired_ids[1::2], strict=True),
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in components.items())


def test_chain_ends_match_sequential_traversal(spark):
    rng = Random(0)
    long_chain = rng.sample(range(1000, 2000), 300)
    successors = {n: rng.choice([None, 5000, *range(n - 8, n + 9)]) for n in range(600)}
    successors |= dict(zip(long_chain, [*long_chain[1:], long_chain[-37]], strict=True))

    def find_end(node):
        visited = []
        while node not in visited and successors[node] in successors:
            visited.append(node)
            node = successors[node]
        return min(visited[visited.index(node) :]) if node in visited else node

    nodes = create_small_df(spark, successors.items(), "node BIGINT, next BIGINT")
    expected = [
        (node, find_end(node))
        for node, next_id in successors.items()
        if next_id in successors
    ]
    assert_same_rows(find_chain_ends(nodes, "node", "next"), expected)


def test_nearest_neighbours_match_brute_force(spark):
    rng = Random(0)
    outliers = [(100, 100, 500), (0, 100, 0)]
    coords_by_group = {
        "crowded": [*[(5, 5, 5)] * 40, *product(range(3, 8), repeat=3), *outliers],
        "scattered": [tuple(map(rng.randrange, (101, 101, 501))) for _ in range(200)],
        "few": [(0, 0, 0), (100, 100, 500), (63, 64, 255)],
        "alone": [(1, 1, 1)],
    }
    points = [
        (group, key, *coords)
        for group, members in coords_by_group.items()
        for key, coords in zip(
            rng.sample(range(1000), len(members)), members, strict=True
        )
    ]
    expected = []
    for group, key, *coords in points:
        candidates = sorted(
            (
                sum((a - b) ** 2 for a, b in zip(coords, other[2:], strict=True)),
                other[1],
            )
            for other in points
            if other[0] == group and other[1] != key
        )
        expected += [
            (group, key, rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:5], start=1)
        ]

    df = create_small_df(
        spark, points, "kind STRING, id BIGINT, x BIGINT, y BIGINT, z BIGINT"
    )
    nearest = find_nearest_neighbours(
        df, "kind", "id", ["x", "y", "z"], bits=9, count=5
    )
    assert_same_rows(
        nearest.select("kind", "id", "rank", "distance", "neighbour.id"), expected
    )


@pytest.mark.parametrize("n_ranges", ["1", "40"])
def test_previous_rows_are_found_across_range_partitions(spark, n_ranges):
    df = spark.range(300).selectExpr("if(id < 200, 0, id DIV 3) AS kind", "id")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": n_ranges,
    }
    with spark_settings(spark, settings):
        pairs = with_previous(df, ["kind"], ["id"]).select("id", "previous.id")
    assert_same_rows(
        pairs, [(n, n - 1) for n in range(1, 300) if n < 200 or (n > 200 and n % 3)]
    )


def test_hot_key_is_detected_and_salted_join_matches_unsalted(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key")
    assert find_hot_keys(skewed_df, "key") == [7]

    aggs = ("count(*)", "sum(id)")
    salted = salted_join(skewed_df, lookup_df, "key", [7], "id")
    assert_same_rows(
        salted.selectExpr(*aggs), skewed_df.join(lookup_df, "key").selectExpr(*aggs)
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr("nullif(id DIV 300, 0) AS team", "id")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_running_total(df, ["team"], ["id"], "id", "total")
    assert_same_rows(
        totals, df.selectExpr("*", "sum(id) OVER (PARTITION BY team ORDER BY id)")
    )

"""Small randomized test tables with many ties, nulls, duplicates, boundary values and hot keys.

All people, schools and upload lines are synthetic test data.
"""

from __future__ import annotations

import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from headway.rules import SKILLS
from tests.tables import band

STUDENT_IDS = [-(2**63), -7, 2**63 - 1, *range(600)]
UNKNOWN_STUDENT_IDS = [9001, 9002, 9003]
HOT_STUDENT_ID = 5
# School 1 is a hot key, 99 is missing from the schools table, and 10-15 are small.
SCHOOL_CHOICES = [
    *[1] * 40,
    *list(range(2, 10)) * 8,
    *range(10, 16),
    99,
    99,
    None,
    None,
]
YEARS = [2018, 2019, 2020, 2022, 2023, 2024, 2025, 2026, 2027]
EDGE_CASE_SCORES = [
    "0",
    "99.99",
    "100",
    "240",
    "250",
    "399.99",
    "400",
    "499.99",
    "500",
    "-0.01",
    "9999",
]
NAMES = [
    *(
        "ana",
        "anna",
        "anná",
        "nana",
        "an",
        "a",
        "bo",
        "josé",
        "jose",
        "jo se",
        "zoë😀",
        "zoë",
    ),
    *(
        "o'neil, jr",
        'say "hi"',
        "two\nlines",
        "back\\slash",
        "NA",
        "null",
        "",
        "  ",
        None,
    ),
    *("wolfeschlegelsteinhausenbergerdorff"[:length] for length in (29, 31, 32, 34)),
    *("wolfeschlegelsteinhausen", "olfeschlegelsteinhausn", "wolfeschlägelsteinhaußen"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    scores = _generate_scores(rng)
    return {
        "students": _students(rng),
        "schools": _schools(rng),
        "scores": _with_duplicates(rng, scores),
        "enrollments": _with_duplicates(rng, _generate_enrollments(rng)),
        "program_changes": _with_duplicates(rng, _generate_program_changes(rng)),
        "score_corrections": _with_duplicates(rng, _generate_corrections(rng, scores)),
        "upload_lines": _generate_upload_lines(rng, scores),
        "id_links": _with_duplicates(rng, _generate_id_links(rng)),
        "bands": [
            band(4, 300, "499.99", "-5.25"),
            band(1, 0, 100, 100),
            band(2, 100, 240, 75),
            band(3, 250, 300, 50),
            band(9, 120, 120, 1),
        ],
        "band_proposals": _generate_proposals(),
        **_generate_tpch_tables(rng),
    }


def _maybe_inject_edge_case(
    rng: Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases or [None]) if rng.random() < 0.06 else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[7]] * 50]
    rng.shuffle(all_rows)
    return all_rows


def _add_text_noise(rng: Random, text: str | None) -> str | None:
    if text is None:
        return None
    padded = [f" {text}  ", text.replace(" ", "   ")]
    return rng.choice(
        [text, text, text.upper(), *padded, unicodedata.normalize("NFD", text)]
    )


def _students(rng: Random) -> list[dict]:
    birth_dates = [date(2010 + n % 4, 1 + n, 5) for n in range(10)] + [
        date(1900, 1, 1),
        None,
    ]
    income_edge_cases = ["Low", "all", "", None]
    languages = ["high marnic"] * 3 + ["súrellan"] * 3 + ["вельмарский", "", None]
    return [
        {
            "student_id": student_id,
            "given_name": _add_text_noise(rng, rng.choice(NAMES[:4] + NAMES)),
            "family_name": _add_text_noise(rng, rng.choice(NAMES)),
            "birth_date": rng.choice(birth_dates),
            "home_language": _add_text_noise(rng, rng.choice(languages)),
            "income_group": _maybe_inject_edge_case(
                rng, rng.choice(["low", "other"]), *income_edge_cases
            ),
            "disability": _maybe_inject_edge_case(
                rng, rng.choice(["yes", "no", "no"]), "YES", None
            ),
        }
        for student_id in STUDENT_IDS
    ]


def _schools(rng: Random) -> list[dict]:
    # Covers a chain, a cycle entered from lower IDs, a self-loop and an unknown successor.
    successors = {
        4: 3,
        3: 9,
        9: 1,
        2: 5,
        5: 12,
        12: 10,
        10: 11,
        11: 12,
        6: 6,
        7: 13,
        13: 99,
    }
    return [
        {
            "school_id": school_id,
            "school_name": rng.choice(["North, Upper", 'The "Annex"', " ", ""]),
            "district_id": None if school_id == 8 else school_id % 3,
            "region_name": ["east", "west", "East", "all", None][school_id % 5],
            "successor_id": successors.get(school_id),
        }
        for school_id in range(1, 16)
    ]


def _generate_scores(rng: Random) -> list[dict]:
    attempts = []
    for student_id in STUDENT_IDS + UNKNOWN_STUDENT_IDS:
        base_score = rng.randrange(0, 300, 5)
        school_id = rng.choice(SCHOOL_CHOICES)
        for year in YEARS[rng.randrange(7) :][:6]:
            base_score = min(base_score + rng.randrange(-10, 100, 5), 480)
            school_id = rng.choice([school_id] * 4 + [rng.choice(SCHOOL_CHOICES)])
            n_attempts = (
                60 if student_id == HOT_STUDENT_ID else rng.choice([0, *[1] * 5, 2, 3])
            )
            for _ in range(n_attempts):
                attempts.append(
                    _generate_attempt(rng, student_id, school_id, year, base_score)
                )
    record_ids = rng.sample(range(100_000), len(attempts))
    return [
        {"record_id": n, **attempt}
        for n, attempt in zip(record_ids, attempts, strict=True)
    ]


def _generate_attempt(
    rng: Random, student_id: int, school_id: int | None, year: int, base_score: int
) -> dict:
    base_score = max(20, base_score + rng.choice([0, 0, 0, -40]))
    skills = {skill: base_score + rng.choice([-20, 0, 0, 0, 15]) for skill in SKILLS}
    tested_at = datetime(year, rng.choice([2, 3]), rng.choice([1, 15]))
    tested_at += timedelta(
        hours=rng.choice([0, 23]), microseconds=rng.choice([0, 0, 1])
    )
    deadline = datetime(year, 6, 1)
    epsilon = timedelta(microseconds=1)
    arrival_times = [
        *[tested_at + timedelta(days=2)] * 12,
        *(tested_at + timedelta(hours=720), tested_at + timedelta(hours=720) + epsilon),
        *(deadline - epsilon, deadline, deadline.replace(year=year + 1)),
    ]
    skill_edge_cases = [
        {**skills, skill: value} for skill in SKILLS for value in (None, None, -1, 500)
    ]
    mean_skill = Decimal(sum(skills.values())) / 4
    return {
        "student_id": _maybe_inject_edge_case(rng, student_id, None, student_id),
        "school_id": school_id,
        "school_year": _maybe_inject_edge_case(
            rng, year, None, year - 1, 0, -1, 20_000
        ),
        "tested_at": _maybe_inject_edge_case(rng, tested_at, None, tested_at),
        "score": _maybe_inject_edge_case(
            rng, mean_skill, None, *map(Decimal, EDGE_CASE_SCORES)
        ),
        "grade": _maybe_inject_edge_case(rng, (student_id + year) % 3, None, -1, 99),
        "test_mode": _maybe_inject_edge_case(
            rng, rng.choice(["paper", "online"]), "Paper", None
        ),
        "skills": _maybe_inject_edge_case(
            rng, skills, None, *skill_edge_cases, dict.fromkeys(SKILLS, 2**31 - 1)
        ),
        "received_at": rng.choice(arrival_times),
        "remark": _maybe_inject_edge_case(rng, None, 'a "long"\nremark ' * 50),
    }


def _random_boundary_date(rng: Random) -> date:
    """Return a random date on or near a census date, a test date or the end of July."""
    month, day = rng.choice([(2, 1), (2, 15), (3, 1), (7, 31)])
    return date(rng.randrange(2017, 2029), month, day) + timedelta(
        days=rng.randrange(-1, 3)
    )


def _random_student_id(rng: Random) -> int:
    return rng.choice(
        [HOT_STUDENT_ID, *rng.choices(STUDENT_IDS + UNKNOWN_STUDENT_IDS, k=19)]
    )


def _generate_enrollments(rng: Random) -> list[dict]:
    rows = []
    for enrollment_id in range(2000):
        start, end = sorted(
            [
                _random_boundary_date(rng),
                _random_boundary_date(rng),
                _random_boundary_date(rng),
            ]
        )[:2]
        rows.append(
            {
                "enrollment_id": enrollment_id,
                "student_id": _random_student_id(rng),
                "school_id": rng.choice(SCHOOL_CHOICES),
                "start_date": _maybe_inject_edge_case(
                    rng, start, None, _random_boundary_date(rng)
                ),
                "end_date": rng.choice(
                    [end] * 7 + [None, start, start - timedelta(days=1)]
                ),
            }
        )
    return rows


def _generate_program_changes(rng: Random) -> list[dict]:
    return [
        {
            "change_id": change_id,
            "student_id": _random_student_id(rng),
            "effective_date": _maybe_inject_edge_case(rng, _random_boundary_date(rng)),
            "program_name": _maybe_inject_edge_case(
                rng, rng.choice(["pull_out", "newcomer"]), "it's", None
            ),
            "recorded_at": datetime(2026, 1, rng.randrange(1, 3)),
        }
        for change_id in range(2000)
    ]


def _generate_corrections(rng: Random, scores: list[dict]) -> list[dict]:
    rows = []
    for correction_id, record in enumerate(
        rng.choices(scores[:: len(scores) // 150], k=400)
    ):
        attempt = _generate_attempt(
            rng, _random_student_id(rng), 2, rng.choice(YEARS), 200
        )
        delay = timedelta(
            hours=rng.choice([-720, 0, 720]), microseconds=rng.randrange(-1, 2)
        )
        rows.append(
            {
                **rng.choice([attempt, {**record, "score": attempt["score"]}]),
                "correction_id": correction_id,
                "record_id": _maybe_inject_edge_case(
                    rng, record["record_id"], -1, -2, -3
                ),
                "change_kind": rng.choice(
                    ["upsert"] * 4 + ["delete", "review", "DELETE", None]
                ),
                "issued_at": record["received_at"] + delay,
            }
        )
    return rows


def _generate_upload_lines(rng: Random, scores: list[dict]) -> list[dict]:
    # Deliberately corrupted fields and lines.
    bad_quotes = ['""', ' "1"', '"1', '1"']
    bad_fields = [
        "NA",
        "na",
        "",
        *bad_quotes,
        "1,5",
        "1.0E+3",
        "-1",
        "1.234",
        "١٢",
        "1\t",
    ]
    lines = [
        None,
        "",
        "   ",
        "record_id,student_id",
        " record_id,,,,,,",
        "Total rows: 3",
        ",,,,,,",
    ]
    source_records = [row for row in scores if row["school_year"] in (2026, None)]
    for record in rng.choices(source_records, k=700):
        tested_at = record["tested_at"] and record["tested_at"].replace(microsecond=0)
        values = [
            record[name]
            for name in ("record_id", "student_id", "school_id", "school_year")
        ]
        fields = [
            "" if value is None else str(value)
            for value in (*values, tested_at, record["score"])
        ]
        fields = [
            rng.choice([field, field, f" {field} ", f'"{field}"']) for field in fields
        ]
        fields = [_maybe_inject_edge_case(rng, field, *bad_fields) for field in fields]
        lines.append(
            ",".join([*fields, rng.choice(["", "a\\", '"a, ""b"""', '" NA "'])])
        )
    return [
        {
            "line_id": line_id,
            "file_name": f"results_{line_id % 3}.csv",
            "line_no": line_id // 3 + 1,
            "uploaded_at": datetime(2026, 5, 1 + line_id % 3),
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_id_links(rng: Random) -> list[dict]:
    chain = [*rng.sample(range(100, 300), 120), UNKNOWN_STUDENT_IDS[0], 301]
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((HOT_STUDENT_ID, dst) for dst in range(320, 350)),
        *(rng.sample(range(350, 600), 2) for _ in range(80)),
        *[(1, 1), (2, None), (3, None), (-8, 10), (11, -8), (-(2**63), 2**63 - 1)],
    ]
    return [{"student_id": src, "other_student_id": dst} for src, dst in pairs]


def _generate_proposals() -> list[dict]:
    proposals = {
        "flat": [band(1, 0, 500, 40)],
        "with a gap, it's said": [band(1, 0, 150, 90), band(2, 200, 450, -10)],
        "out of reach": [band(1, 600, 700, 0)],
        "overlapping": [
            band(1, 0, 500, 10),
            band(2, 100, 110, 10),
            band(3, 200, 210, 10),
        ],
        "hollow": [band(1, 0, 100, 10), band(2, 200, 200, 10)],
    }
    return [
        {"proposal": name, **row} for name, rows in proposals.items() for row in rows
    ]


def _generate_tpch_tables(rng: Random) -> dict[str, list[dict]]:
    price_edge_cases = [
        None,
        float("nan"),
        float("inf"),
        1e30,
        -0.004,
        -0.005,
        99999.995,
        499999.995,
    ]
    year_boundaries = ["1998-12-31", "1999-01-01", "2000-12-31 23:00", "2001-01-01"]
    order_dates = [datetime.fromisoformat(day) for day in year_boundaries]
    return {
        "orders": [
            {
                "o_orderkey": order_key,
                "o_custkey": _maybe_inject_edge_case(rng, rng.randrange(120)),
                "o_totalprice": rng.choice(
                    [25_000.0 * n for n in range(21)] + price_edge_cases
                ),
                "o_orderdate": _maybe_inject_edge_case(rng, rng.choice(order_dates)),
            }
            for order_key in range(900)
        ],
        "customer": [
            {"c_custkey": n, "c_nationkey": _maybe_inject_edge_case(rng, n % 5)}
            for n in range(100)
        ],
        "nation": [{"n_nationkey": n, "n_regionkey": n % 3} for n in range(4)],
        "region": [
            {"r_regionkey": 0, "r_name": "north"},
            {"r_regionkey": 1, "r_name": "south"},
        ],
    }

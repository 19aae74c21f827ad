"""Small test cases with hand-calculated expected results, mostly covering boundary conditions.

With the default bands, the growth target is 100 for a prior score below 100, and 75 in [100, 200).
"""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from headway.catalog import JOBS
from headway.rules import SKILLS
from tests.compare import assert_same_rows
from tests.parallel import submit_selected_jobs
from tests.tables import band, make_student_rows, score, write_input_tables

ONE_MICROSECOND = timedelta(microseconds=1)
SCHOOLS = [
    {"school_id": n, "school_name": "x", "district_id": 10 * n} for n in (1, 2, 3)
]

CASES = {}
_id_counter = count(1000)


def case(build):
    """Register a function, named after a job, that returns its input tables and expected rows."""
    CASES[build.__name__] = build
    return build


def path(student_id, first_year, *points, **overrides):
    """Build a student's score rows for consecutive years, skipping years whose score is None."""
    points_by_year = enumerate(points, first_year)
    return [
        score(next(_id_counter), student_id, year, p, **overrides)
        for year, p in points_by_year
        if p is not None
    ]


def make_cohort(n_met, n_missed, year=2021, **overrides):
    """Build scores for new students who start at 100 and just meet or miss the ``year`` target."""
    final_scores = [175] * n_met + ["174.99"] * n_missed
    return [
        row
        for points in final_scores
        for row in path(next(_id_counter), year - 1, 100, points, **overrides)
    ]


def make_enrollment(student_id, school_id, start, end=None):
    date_range = {
        "start_date": date.fromisoformat(start),
        "end_date": end and date.fromisoformat(end),
    }
    return {
        "enrollment_id": next(_id_counter),
        "student_id": student_id,
        "school_id": school_id,
        **date_range,
    }


def make_skills(*values):
    return dict(zip(SKILLS, values, strict=True))


def lines(*texts, file_name="a.csv", day=1):
    metadata = {"file_name": file_name, "uploaded_at": datetime(2026, 6, day)}
    numbered_lines = enumerate(texts, 1)
    return [
        {"line_id": next(_id_counter), "line_no": n, "line_text": t, **metadata}
        for n, t in numbered_lines
    ]


@case
def audit_sample():
    scores = [
        *(score(n, n, 2020, 1) for n in range(7)),
        score(7, 7, 2020, 1, school_id=None),
    ]
    sampled_ids = sorted(
        range(7), key=lambda n: hashlib.sha256(f"audit:{n}".encode()).digest()
    )[:5]
    rows = [(n, 2020, 1, n, rank, 1.4) for rank, n in enumerate(sampled_ids, 1)]
    return {"scores": scores}, [*rows, (7, 2020, None, 7, 1, 1.0)]


@case
def score_exclusions():
    rows = [
        (1, Decimal(0), None),
        (1, Decimal("499.99"), None),
        (1, Decimal(500), "out_of_range"),
        (2, None, "missing_score"),
        (None, None, "missing_key"),
        (2, Decimal(1), "unknown_entity"),
    ]
    scores = [
        score(n, student_id, 2020, points)
        for n, (student_id, points, _) in enumerate(rows)
    ]
    expected = [
        (n, row[0], 2020, datetime(2020, 3, 1), *row[1:]) for n, row in enumerate(rows)
    ]
    return {"scores": scores, "students": make_student_rows(1)}, expected


@case
def yearly_scores():
    scores = [
        score(9, 1, 2020, 300, tested_at=datetime(2020, 2, 1)),
        score(1, 1, 2020, 200),
    ]
    scores += [*[score(2, 1, 2020, 100)] * 2, score(3, 1, 2020, 500)]
    return {"scores": scores}, [(1, 2020, 2, datetime(2020, 3, 1), 100, 2, 3, 300)]


@case
def score_quality_by_school():
    deadline = datetime(2020, 3, 31)
    scores = [
        *[
            score(
                1, 1, 2020, "2.5", skills=make_skills(1, 2, 3, 4), received_at=deadline
            )
        ]
        * 2,
        score(
            2,
            2,
            2020,
            3,
            skills=make_skills(1, 2, 3, 4),
            received_at=deadline + ONE_MICROSECOND,
        ),
        score(3, None, 2020, None, skills=make_skills(1, 2, 3, None)),
    ]
    enrollments = [
        make_enrollment(1, 1, "2019-09-01", "2020-03-01"),
        make_enrollment(2, 1, "2019-09-01", "2020-02-29"),
    ]
    return {"scores": scores, "enrollments": enrollments}, [
        (2020, 1, 4, 3, 1, 1, 1, 1, 1)
    ]


@case
def score_reliability():
    # Two skills are identical with variance 10 and two are constant, so alpha is 4/3 x (1 - 1/2).
    skill_scores = [make_skills(6 * (n % 2), 6 * (n % 2), 0, 0) for n in range(10)]
    scores = [
        score(n, n, 2020, 1, skills=skills) for n, skills in enumerate(skill_scores)
    ]
    stddev = 40**0.5 / 4
    return {"scores": scores}, [(2020, None, None, 10, stddev, 2 / 3, stddev / 3**0.5)]


@case
def band_proposal_impact():
    scores = path(1, 2020, 100, 150) + path(2, 2020, 50, 150) + path(3, 2020, 300, 400)
    proposed_bands = [
        {"proposal": "p", **row}
        for row in (band(1, 0, 100, 101), band(2, 100, 200, 50))
    ]
    expected = [("p", 2020, 0, 0, None, 0, 0), ("p", 2021, 2, 1, 5000, 1, 1)]
    return {"scores": scores, "band_proposals": proposed_bands}, expected


@case
def language_group_gaps():
    scores_by_language = {
        " Créole ": make_cohort(4, 1),
        "CRÉOLE": make_cohort(4, 1),
        "x": make_cohort(1, 8),
    }
    scores_by_language[" "] = make_cohort(1, 0)
    students = [
        {"student_id": row["student_id"], "home_language": language}
        for language, scores in scores_by_language.items()
        for row in scores[::2]
    ]
    suppressed_rows = [
        (2021, 10, language, None, None, None, True) for language in ("x", None)
    ]
    tables = {"scores": sum(scores_by_language.values(), []), "students": students}
    return tables, [(2021, 10, "créole", 8000, 2000, 6000, False), *suppressed_rows]


@case
def late_score_impact():
    deadline = datetime(2021, 6, 1)
    scores = path(1, 2020, 100, 175, received_at=deadline - ONE_MICROSECOND)
    scores += path(2, 2020, 100) + path(2, 2021, 100, received_at=deadline)
    scores += path(3, 2020, 100, received_at=deadline) + path(3, 2021, 100)
    return {"scores": scores}, [(2021, 10, 1, 1, 10000, 3, 1, 3333)]


@case
def lowest_progress_schools():
    # With 21 schools, the bottom two ranks are selected. Two schools tie at rank 2.
    n_met = dict.fromkeys(range(1, 22), 9) | {1: 0, 2: 1, 3: 1}
    scores = make_cohort(5, 5, 2020, school_id=1) + make_cohort(0, 9, school_id=22)
    scores += [
        row
        for school_id, n in n_met.items()
        for row in make_cohort(n, 10 - n, school_id=school_id)
    ]
    tied_rows = [(2021, school_id, 10, 1000, 21, 2, 1) for school_id in (2, 3)]
    return {"scores": scores}, [
        (2020, 1, 10, 5000, 1, 1, 1),
        (2021, 1, 10, 0, 21, 1, 2),
        *tied_rows,
    ]


@case
def mix_adjusted_rates():
    scores = (
        make_cohort(2, 0)
        + make_cohort(1, 1, school_id=2)
        + make_cohort(0, 1, school_id=3, grade=1)
    )
    return {"scores": scores}, [
        (2021, 1, 2, 2, 1.5, 4 / 3),
        (2021, 2, 2, 1, 1.5, 2 / 3),
        (2021, 3, 1, 0, 0.0, None),
    ]


@case
def pooled_progress_rates():
    z2 = 1.96**2
    margin = 1.96 / (2 + 1.96**2) ** 0.5 / 2
    return {
        "scores": make_cohort(1, 0, 2020)
        + make_cohort(0, 1, 2022)
        + make_cohort(0, 1, 2023)
    }, [
        (2020, 1, 1, 1, 1, 10000, 1 / (1 + z2), 1.0),
        (2022, 1, 2, 2, 1, 5000, 0.5 - margin, 0.5 + margin),
        (2023, 1, 2, 2, 0, 0, 0.0, z2 / (2 + z2)),
    ]


@case
def progress_by_attended_school():
    # The later test date is excluded, so both schools have two enrolled days.
    enrollments = [
        make_enrollment(1, 2, "2019-09-01", "2020-03-02"),
        make_enrollment(1, 3, "2021-02-27"),
    ]
    enrollments.append(make_enrollment(1, 3, "2021-02-28"))
    tables = {
        "scores": path(1, 2020, 100, 175) + path(2, 2020, 100, 0),
        "enrollments": enrollments,
    }
    return tables, [(2021, 2, 1, 1, 1, 10000), (2021, None, 1, 0, 1, 0)]


@case
def progress_by_person():
    scores = path(1, 2020, 100, 0) + path(2, 2021, 175) + path(3, 2020, 100, 0)
    links = [
        {"student_id": 9, "other_student_id": other_id} for other_id in (1, 2, None)
    ]
    expected = [(2020, 1, 2, 0, 0, 0, None), (2021, 1, 2, 2, 1, 1, 5000)]
    return {"scores": scores, "id_links": links}, expected


@case
def progress_by_program():
    change_specs = [
        ((2020, 3, 2), 1, "a"),
        ((2021, 3, 1), 9, "b"),
        ((2021, 3, 1), 5, "c"),
    ]
    changes = [
        {"change_id": n, "student_id": 1, "program_name": name}
        | {
            "effective_date": date(*effective_ymd),
            "recorded_at": datetime(2022, 1, recorded_day),
        }
        for n, (effective_ymd, recorded_day, name) in enumerate(change_specs)
    ]
    tables = {"scores": path(1, 2020, 100, 175), "program_changes": changes}
    return tables, [(2020, None, 1, 0, 0, None), (2021, "b", 1, 1, 1, 10000)]


@case
def progress_by_subgroups():
    students = [{"student_id": 1, "income_group": "low"}]
    group_keys = [(3, "low"), (3, None), (None, "low"), (None, None)]
    expected = [
        (2020, gid, *group_keys[gid // 2], None, 1, 0, 0, None) for gid in range(8)
    ]
    return {"scores": path(1, 2020, 1, grade=3), "students": students}, expected


@case
def rate_change_breakdown():
    # Band 2's student share falls from 1 to 1/2 as its rate rises from 1/2 to 1. Band 1 is new, with rate 0.
    scores = make_cohort(1, 1, 2021) + make_cohort(1, 0, 2022) + path(1, 2021, 50, 50)
    return {"scores": scores}, [(2022, 10, 0.5, 0.5, -0.375, 0.375)]


@case
def retest_impact():
    scores = path(4, 2020, 100, 0)
    for student_id, first_score, retest_score in (
        (1, 0, 175),
        (2, 0, 175),
        (3, 175, 0),
    ):
        scores += path(student_id, 2020, 100, first_score) + path(
            student_id, 2021, retest_score
        )
    return {"scores": scores}, [(2021, 1, 4, 2, 3, 2, 1, 5000, 2500)]


def peers():
    score_pairs = [(100, 100), (100, 110), ("124.99", "134.99"), (100, 130), (125, 126)]
    return [
        row for n, points in enumerate(score_pairs) for row in path(n, 2020, *points)
    ]


@case
def growth_percentiles():
    metrics = [(0, 4, 12), (10, 4, 50), (10, 4, 50), (30, 4, 87), (1, 1, 50)]
    return {"scores": peers()}, [(n, 2021, *row) for n, row in enumerate(metrics)]


@case
def school_median_growth():
    scores = [row | {"school_id": int(row["student_id"] > 1)} for row in peers()]
    return {"scores": scores}, [(2021, 0, 2, 5.0, 31.0), (2021, 1, 3, 10.0, 50.0)]


@case
def band_transitions():
    scores = (
        path(1, 2020, "99.99", 100)
        + path(2, 2020, 0)
        + path(3, 2020, 0)
        + path(4, 2021, 0)
    )
    return {"scores": scores}, [
        (2020, None, 1, 3, 10000),
        (2021, 1, 2, 1, 3333),
        (2021, 1, None, 2, 6667),
        (2021, None, 1, 1, 10000),
    ]


@case
def on_track_status():
    points = [100, 160, "219.99", None, None, 399, 400, 0]
    statuses = [
        "baseline",
        "on_track",
        "behind",
        None,
        None,
        "overdue",
        *["proficient"] * 2,
    ]
    expected = [
        (1, 2019 + n, Decimal(points[n]), 100, n, s)
        for n, s in enumerate(statuses)
        if s
    ]
    return {"scores": path(1, 2019, *points)}, expected


@case
def paper_online_concordance():
    attempts = [("paper", 1, 10), ("paper", 1, 20), ("paper", 1, 20), ("paper", 2, 10)]
    attempts += [("online", 1, points) for points in range(1, 7)]
    scores = [
        score(n, n, 2020, p, test_mode=m, grade=g)
        for n, (m, g, p) in enumerate(attempts)
    ]
    return {"scores": scores}, [(1, 10, 1, 2), (1, 20, 2, 6), (2, 10, 1, None)]


@case
def skill_growth():
    scores = []
    for student_id, current_skills in enumerate(
        [make_skills(1, 1, 5, 7), make_skills(3, 500, 5, None)]
    ):
        scores += path(student_id, 2020, 1, skills=make_skills(0, 0, 0, 0))
        scores += path(student_id, 2021, 1, skills=current_skills)
    return {"scores": scores}, [
        (2021, None, "listening", 2, 2.0, 2**0.5, 1),
        (2021, None, "speaking", 1, 1.0, None, 1),
        (2021, None, "reading", 2, 5.0, 0.0, 0),
        (2021, None, "writing", 1, 7.0, None, 0),
    ]


@case
def time_to_proficiency():
    score_histories = [(0, 400, 0), (0, 399), (0, None, 400), (0, 1, 2), (400, 0)]
    scores = [
        row
        for n, points in enumerate(score_histories)
        for row in path(n, 2020, *points)
    ]
    return {"scores": scores}, [(1, 1, 4, 1, 1, 0.25), (1, 2, 2, 1, 1, 0.625)]


@case
def unusual_school_gains():
    school_gains = [4, 9, 10, 10, 11, 15, 16, 10, 10]
    scores = [
        row
        for school_id, gain in enumerate(school_gains)
        for _ in range(10)
        for row in path(next(_id_counter), 2020, 0, gain, school_id=school_id)
    ]
    outlier_flags = {4: "low", 16: "high"}
    expected = [
        (2021, n, 10, mean, 10, 1, outlier_flags.get(mean))
        for n, mean in enumerate(school_gains)
    ]
    return {"scores": scores}, expected


@case
def enrollment_conflicts():
    enrollments = [
        make_enrollment(1, 1, "2020-01-01"),
        make_enrollment(1, 2, "2019-01-01", "2020-01-01"),
    ]
    enrollments.append(make_enrollment(1, 2, "2026-07-30"))
    return {"enrollments": enrollments}, [
        (1, 1, 2, date(2020, 1, 1), date(2026, 7, 31), 3)
    ]


@case
def enrollment_spells():
    enrollments = [
        make_enrollment(1, 1, "2020-01-01", "2020-01-02"),
        make_enrollment(1, 1, "2020-01-03", "2020-01-03"),
    ] * 2
    enrollments += [
        make_enrollment(1, 1, "2020-01-05"),
        make_enrollment(1, 1, "2024-01-01", "2024-01-01"),
    ]
    return {"enrollments": enrollments}, [
        (1, 1, date(2020, 1, 1), date(2020, 1, 3), 3, 2),
        (1, 1, date(2020, 1, 5), None, None, 2),
    ]


@case
def exit_candidates():
    scores = path(1, 2026, 400, skills=make_skills(350, 400, 400, 450)) + path(
        3, 2025, 400, 399
    )
    scores += path(2, 2026, 400, skills=make_skills(349, 400, 400, 451)) + path(
        4, 2026, 400
    )
    enrollments = [
        make_enrollment(n, 2, "2020-01-01", "2026-07-31" if n < 4 else "2026-07-30")
        for n in range(1, 5)
    ]
    expected = [(1, 2026, 400, 350, 2, True), (2, 2026, 400, 349, 2, False)]
    return {"scores": scores, "enrollments": enrollments}, expected


@case
def long_term_learners():
    scores = [
        row for student_id in (1, 2, 3) for row in path(student_id, 2020, 100, 100)
    ]
    enrollments = [
        make_enrollment(1, 1, "2016-07-31"),
        make_enrollment(2, 1, "2016-08-01"),
    ]
    expected = [(2020, 10, 3, 1, 0, 0, 0), (2021, 10, 3, 1, 1, 1, 5000)]
    return {"scores": scores, "enrollments": enrollments}, expected


@case
def participation_rates():
    # Exactly 95% of the 20 students enrolled on 1 February are tested.
    enrollments = [
        make_enrollment(student_id, 1, "2020-02-01", "2020-02-01")
        for student_id in range(20)
    ]
    enrollments += [
        make_enrollment(20, 1, "2020-02-02", "2021-01-31"),
        make_enrollment(19, 2, "2026-01-01"),
    ]
    scores = [score(n, n, 2020, 1 if n < 19 else 500) for n in range(21)]
    expected = [(2020, 1, 20, 19, 9500, False), (2026, 2, 1, 0, 0, True)]
    return {"scores": scores, "enrollments": enrollments}, expected


@case
def reconcile_uploads():
    def make_csv_line(record_id, points):
        return f"{record_id},1,1,2026,2026-03-01 00:00:00,{points},"

    scores = [score(n, 1, 2026 if n < 4 else 2025, 5) for n in range(1, 6)]
    uploads = lines(
        make_csv_line(1, "5.00"),
        make_csv_line(2, 6),
        make_csv_line(4, 5),
        make_csv_line(9, 7),
        day=2,
    )
    return {
        "scores": scores,
        "upload_lines": uploads + lines(make_csv_line(1, 8), "3,cut"),
    }, [
        (2, "different", "score", 5, 6),
        (3, "only_held", None, 5, None),
        (4, "different", "school_year,tested_at", 5, 5),
        (9, "only_uploaded", None, None, 7),
    ]


@case
def upload_receipts():
    # The last two lines are intentionally malformed.
    uploads = lines("record_id,student_id", "1,,,,,,", "x,,,,,,", "1,")
    return {"upload_lines": uploads}, [
        ("a.csv", datetime(2026, 6, 1), 4, 1, 1, 1, 1, 3, 3333)
    ]


@case
def apportion_support_funds():
    # The second enrollment interrupts the first, which ends in the next school year.
    enrollments = [
        make_enrollment(1, 1, "2020-07-30", "2020-08-01"),
        make_enrollment(1, 2, "2020-07-31", "2020-07-31"),
    ]
    enrollments += [
        make_enrollment(2, school_id, "2020-01-01", "2020-01-01")
        for school_id in (1, 3, 99)
    ]
    return {"enrollments": enrollments * 2, "students": make_student_rows(1, 2)}, [
        (2020, 10, 1, 1, Decimal("33333333.34")),
        (2020, 20, 1, 1, Decimal("33333333.33")),
        (2020, 30, 1, 1, Decimal("33333333.33")),
        (2021, 10, 1, 1, 100_000_000),
    ]


@case
def purge_expired_records():
    latest_expired_ts = datetime(2021, 8, 1) - ONE_MICROSECOND
    scores = [
        score(n, n, 2020, 1, received_at=latest_expired_ts + ONE_MICROSECOND * (n == 4))
        for n in range(2, 6)
    ]
    tables = {
        "scores": scores + scores[:1],
        "enrollments": [make_enrollment(5, 1, "2015-01-01")],
        "id_links": [{"student_id": n, "other_student_id": n + 1} for n in (1, 3)],
        "score_corrections": [
            {"correction_id": 1, "record_id": 2, "issued_at": latest_expired_ts}
        ],
    }
    purged_counts = {"students": 1, "scores": 2, "id_links": 1, "score_corrections": 1}
    return tables, [
        (1, name, date(2021, 7, 31), n) for name, n in purged_counts.items()
    ]


@case
def forecast_tested_students():
    # Half of the grade 0 students return the next year, and the grade 0 intake is carried forward.
    scores = (
        path(1, 2024, 1, grade=0)
        + path(2, 2024, 1, grade=0)
        + path(1, 2025, 1, grade=1)
    )
    scores += path(3, 2025, 1, grade=0)
    metrics_by_grade = {0: (1, None, 1.0), 1: (1, None, 0.5), 2: (0, None, 0.5)}
    expected = [
        (2026, 10, grade, *metrics_by_grade.get(grade, (0, None, 0.0)))
        for grade in range(13)
    ]
    return {"scores": scores}, expected


@case
def progress_by_region():
    orders = [
        (1, 1999, 50_000),
        (1, 2000, 150_000),
        (2, 1999, 99_999.99),
        (2, 2000, 199_999.98),
    ]
    orders += [
        (3, 1999, 100_000),
        (3, 2000, 175_000),
        (4, 1998, 10_000),
        (4, 2000, 400_000),
    ]
    return {
        "orders": [
            {"o_orderkey": n, "o_custkey": key}
            | {"o_orderdate": datetime(year, 3, 1), "o_totalprice": price}
            for n, (key, year, price) in enumerate(orders)
        ],
        "customer": [{"c_custkey": key, "c_nationkey": 1} for key in range(1, 5)],
        "nation": [{"n_nationkey": 1, "n_regionkey": 1}],
        "region": [{"r_regionkey": 1, "r_name": "A"}],
    }, [("A", 4, 3, 2, 6667)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables, expected = CASES[name]()
        default_students = make_student_rows(
            *{row["student_id"] for row in tables.get("scores", ())} - {None}
        )
        tables = {"students": default_students, "schools": SCHOOLS} | tables
        return (
            JOBS[name](spark, write_input_tables(base_dir / name, **tables)).collect(),
            expected,
        )

    return submit_selected_jobs(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(*outcomes[name].result())

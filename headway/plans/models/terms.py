"""Shared model features, defined as named SQL expressions that evaluate to non-null integers."""

from headway.rules import SCORE_LIMIT

PRIOR_SCORE_TERMS = {
    "prior_hundredths": "bigint(100 * prior_score)",
    "prior_hundredths_squared": "bigint(100 * prior_score) * bigint(100 * prior_score)",
}

DEMOGRAPHIC_TERMS = {
    "low_income": "int(income_group <=> 'low')",
    "has_disability": "int(disability <=> 'yes')",
}

# Null or out-of-range grades get an indicator term so they do not bias the grade coefficient.
GRADE_TERMS = {
    "grade_number": "if(grade BETWEEN 0 AND 12, grade, 0)",
    "grade_unknown": "if(grade BETWEEN 0 AND 12, 0, 1)",
}


def build_binned_quadratic_terms(score_col: str) -> dict[str, str]:
    """Build linear and quadratic terms for a score in five-point bins, centered on the scale midpoint.

    Binning keeps feature cardinality low. Centering reduces collinearity between the two terms,
    so an iterative fit converges quickly.
    """
    centered_bin = f"({score_col} DIV 5 - {SCORE_LIMIT // 10})"
    return {
        f"{score_col}_steps": centered_bin,
        f"{score_col}_steps_squared": f"{centered_bin} * {centered_bin}",
    }

"""Score scale constants and reporting rules shared across jobs."""

from datetime import date, timedelta

# Valid scores and skill scores are in the half-open range [MIN_SCORE, SCORE_LIMIT).
MIN_SCORE = 0
SCORE_LIMIT = 500
PROFICIENT_SCORE = 400

SKILLS = ("listening", "speaking", "reading", "writing")

# Metrics for groups with fewer students than this are suppressed and not evaluated.
MIN_GROUP_SIZE = 10

# Bucket width for prior scores. Scores in the same bucket count as comparable baselines.
START_BUCKET_WIDTH = 25

# A school year runs from August through July, and is labeled by the calendar year it ends in.
SCHOOL_YEAR_START_MONTH = 8
FIRST_REPORTED_YEAR = 2019
LAST_REPORTED_YEAR = 2026
END_OF_LAST_YEAR = date(LAST_REPORTED_YEAR, SCHOOL_YEAR_START_MONTH, 1) - timedelta(
    days=1
)

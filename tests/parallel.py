"""Helper for running the jobs of parametrized tests concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[str, Future]:
    """Call ``run_job`` for each job name needed by the selected tests that use this fixture.

    A single job leaves most cores idle on small tables, so jobs run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in {t.callspec.params["name"] for t in tests}
        }

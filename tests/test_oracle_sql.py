"""Each ledger job against the SQL that states its result, run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from tablescope.plans import ledger_jobs
from tests.helpers import compare_with_sql

SQL_DIR = Path(ledger_jobs.__file__).parent / "sql"
JOBS = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(ledger_jobs, p.stem))

# The figures SQL keeps fiscal_year as it is, which holds for tables whose
# fiscal_year is complete; the odd copy has gaps there, which cleaning fills
# with the median (see test_clean_fills_integer_gaps_with_median_as_double).
NOT_STATED = {("figures_clean", "odd")}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, scale):
    if (name, scale) in NOT_STATED:
        pytest.skip("the SQL does not state this case")
    folder = request.getfixturevalue(scale)
    job = getattr(ledger_jobs, name)
    ok, why = compare_with_sql(job(spark, folder), ledger_jobs.expected_sql(name), folder)
    assert ok, why

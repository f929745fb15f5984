import pytest

from tests.helpers import assert_same, duck
from tidemark.plans import market, plain_sql

JOBS = {
    "session_ticks": ["tick_id"],
    "select_history": ["symbol", "datetime"],
    "bar_gap_report": ["symbol", "session_id"],
    "bar_reconcile": ["symbol", "bar_start"],
    "instrument_coverage": ["symbol"],
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, request, tables, job):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(market, job)(spark, tables_dir).toPandas()
    want = duck(tables_dir, plain_sql(job))
    assert_same(got, want, JOBS[job])

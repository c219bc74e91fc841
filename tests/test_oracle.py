"""Each query with reference SQL returns exactly what the SQL returns over
the same tables (sf0.01 and the odd-rows copy)."""

import pytest

from compare import data_dir, duck, rows_equal
from ledgerlens.oracle import ORACLE_SQL
from ledgerlens.plans import jobs

JOBS = {
    name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name)
    for name in ORACLE_SQL
}
ORDERED = {"active_accounts"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = JOBS[name](spark, folder).collect()
    want = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    ok, why = rows_equal(got, want, ordered=name in ORDERED)
    assert ok, why

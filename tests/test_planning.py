"""Jobs that look at all recommended moves together."""

import pytest

from shipwise.plans import planning
from tests.compare import assert_same

CASES = [
    (planning.customer_impact_of_moves, planning.CUSTOMER_IMPACT_SQL, ["customer_id"]),
    (planning.split_orders_after_moves, planning.SPLIT_ORDERS_SQL, ["factories_now", "factories_after"]),
    (planning.dual_sourcing_plan, planning.DUAL_SOURCING_SQL, ["product_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_tables, odd_tables, job, sql, keys, which):
    tables = small_tables if which == "small" else odd_tables
    assert_same(job(spark, tables), tables, sql, keys, rel=1e-7, abs_=1e-6)


def test_two_factories_are_never_slower_than_the_fastest(spark, small_tables):
    assert all(r.lead_time_gain >= -1e-9 for r in planning.dual_sourcing_plan(spark, small_tables, w=1.0).collect())

"""Reporting chains with a missing manager and a cycle."""

import os

from tessera.plans.hierarchy import staff_reporting_chain


def test_chain_depth_top_and_breaks(spark, scratch):
    # Made-up staff rows: 1 is the top, 4 names a missing manager, 5 and 6 form a cycle.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5)]
    staff = spark.createDataFrame(rows, "employee_id int, reports_to int")
    os.makedirs(scratch, exist_ok=True)
    staff.write.parquet(os.path.join(scratch, "staff.parquet"))
    got = {r.employee_id: (r.depth, r.top_id, list(r.chain), r.broken) for r in staff_reporting_chain(spark, scratch).collect()}
    assert got[1] == (0, 1, [1], False)
    assert got[3] == (2, 1, [3, 2, 1], False)
    assert got[4] == (0, 4, [4], True)
    assert got[5] == (1, 6, [5, 6], True)


def test_a_long_chain_of_managers(spark, scratch):
    # Made-up staff rows: each of 3,000 employees reports to the one before.
    staff = spark.range(1, 3001).selectExpr("CAST(id AS INT) AS employee_id", "CAST(NULLIF(id - 1, 0) AS INT) AS reports_to")
    staff.write.parquet(os.path.join(scratch, "staff.parquet"))
    got = {r.employee_id: r for r in staff_reporting_chain(spark, scratch).collect()}
    assert len(got) == 3000 and got[3000].depth == 2999 and got[3000].chain[:3] == [3000, 2999, 2998]
    assert {r.top_id for r in got.values()} == {1} and not any(r.broken for r in got.values())

"""End-to-end pipelines on hand-built exports."""

import os

from pyspark.sql import types as T

from tessera.plans.loads import TableLoad, load_warehouse_tables


def _csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_warehouse_load_reports_extra_missing_and_rejects(spark, scratch):
    _csv(os.path.join(scratch, "staff", "s.csv"), "EmployeeId,LastName,FirstName,FaxOld\n1,Ada,Lee,x\n,Bo,Kim,y\nz,Cy,Li,w\n")
    target = T.StructType([
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("salary", T.FloatType()),
    ])
    load = TableLoad("staff", os.path.join(scratch, "staff"), target, ["employee_id", "last_name", "first_name"])
    row = load_warehouse_tables(spark, [load], os.path.join(scratch, "out")).first()
    assert (row.rows_read, row.rows_loaded, row.rows_rejected) == (3, 1, 2)
    assert list(row.extra_columns) == ["fax_old"] and list(row.missing_columns) == ["salary"]

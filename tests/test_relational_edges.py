"""Relational jobs on tiny hand-built tables with the awkward cases."""

import datetime as dt
import os
from decimal import Decimal

from tessera.plans import relational


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, supplier_id int, category_id int, category string, "
    "quantity_per_unit string, list_price decimal(10,2), sizes string, units_in_stock smallint, "
    "units_on_order smallint, reorder_level smallint, discontinued int"
)


def _product(pid, name, price, category, sizes=None):
    return (pid, name, 1, 1, category, None, None if price is None else Decimal(price), sizes, 1, 0, 0, 0)


def test_prices_round_half_up_in_decimal(spark, scratch):
    # Made-up catalogue rows for the test.
    _write(spark, scratch, "products", [_product(1, "Cap", "9.95", "Accessories"), _product(2, "Tee", "24.95", "Mens"),
                                        _product(3, "Odd", None, None)], PRODUCT_SCHEMA)
    got = {r.product_id: r.sale_price for r in relational.fn_multiply_round(spark, scratch).collect()}
    assert got == {1: Decimal("6.97"), 2: Decimal("17.47"), 3: None}


def test_not_drops_unknown_and_like_is_case_sensitive(spark, scratch):
    accounts = [
        ("K1", "A", "c", "x", "a", "NW", "1", "Belmora", None, None, None, None),
        ("K2", "B", "c", "x", "a", "SE", "1", "Belmora", None, None, None, None),
        ("K3", "C", "c", "x", "a", None, "1", "Belmora", None, None, None, None),
    ]
    schema = ("customer_code string, company_name string, contact_name string, contact_title string, address string, "
              "region string, postal_code string, country string, phone string, fax string, remarks string, city string")
    _write(spark, scratch, "accounts", accounts, schema)
    assert [r.customer_code for r in relational.filter_not(spark, scratch).collect()] == ["K2"]
    _write(spark, scratch, "products", [_product(1, "Kale", "1.00", "x"), _product(2, "KALE", "1.00", "x"),
                                        _product(3, " Kale", "1.00", "x")], PRODUCT_SCHEMA)
    assert [r.product_id for r in relational.filter_like(spark, scratch).collect()] == [1]


def test_date_range_includes_both_end_days(spark, scratch):
    schema = ("order_id bigint, customer_code string, employee_id int, order_date date, required_date date, "
              "shipped_date date, delivered_date date, ship_via smallint, freight float, subtotal decimal(19,2), "
              "delivery decimal(6,2), ship_city string, ship_country string, ship_postal_code string")
    day = dt.date
    rows = [(i, "K", 1, d, d, None, None, 1, 1.0, Decimal("1.00"), None, "c", "x", "1")
            for i, d in enumerate([day(2020, 1, 31), day(2020, 2, 1), day(2020, 2, 29), day(2020, 3, 1)])]
    _write(spark, scratch, "order_headers", rows, schema)
    assert sorted(r.order_id for r in relational.filter_between_dates(spark, scratch).collect()) == [1, 2]
    assert relational.agg_sum(spark, scratch).first().total_subtotal == Decimal("2.00")


def test_concat_is_null_when_a_part_is_null_and_right_join_keeps_all_orders(spark, scratch):
    schema = ("customer_code string, company_name string, contact_name string, contact_title string, address string, "
              "region string, postal_code string, country string, phone string, fax string, remarks string, city string")
    # Made-up accounts and orders for the test.
    accounts = [("K1", "A", " Ann ", "Owner", "a", None, "1", "Belmora", None, None, None, "c"),
                ("K2", "B", None, "Owner", "a", None, "1", "Cestria", None, None, None, "c")]
    _write(spark, scratch, "accounts", accounts, schema)
    got = {r.customer_code: r.display for r in relational.fn_concat(spark, scratch).collect()}
    assert got == {"K1": " Ann  Owner", "K2": None}
    order_schema = ("order_id bigint, customer_code string, employee_id int, order_date date, required_date date, "
                    "shipped_date date, delivered_date date, ship_via smallint, freight float, subtotal decimal(19,2), "
                    "delivery decimal(6,2), ship_city string, ship_country string, ship_postal_code string")
    d = dt.date(2022, 3, 1)
    orders = [(i, code, 1, d, d, None, None, 1, 1.0, Decimal("1.00"), None, "c", "x", "1")
              for i, code in enumerate(["K1", "K2", None, "K9"])]
    _write(spark, scratch, "order_headers", orders, order_schema)
    right = {r.order_id: (r.customer_code, r.company_name) for r in relational.join_right(spark, scratch).collect()}
    assert right == {0: ("K1", "A"), 1: ("K2", None), 2: (None, None), 3: ("K9", None)}


def test_reorder_report_adds_small_integers_without_overflow(spark, scratch):
    from tessera.plans import reports

    rows = [
        (1, "Big", 1, 1, "x", None, Decimal("1.00"), None, 30000, 30000, 32000, 0),
        (2, "Low", 1, 1, "x", None, Decimal("1.00"), None, 1, 2, 10, 0),
        (3, "Gone", 1, 1, "x", None, Decimal("1.00"), None, 0, 0, 10, 1),
    ]
    _write(spark, scratch, "products", rows, PRODUCT_SCHEMA)
    got = sorted((r.product_id, r.shortfall) for r in reports.reorder_report(spark, scratch).collect())
    assert got == [(2, 7)]


def test_late_files_need_more_than_thirty_days(spark, scratch):
    from tessera.plans import reports

    order_schema = ("order_id bigint, customer_code string, employee_id int, order_date date, required_date date, "
                    "shipped_date date, delivered_date date, ship_via smallint, freight float, subtotal decimal(19,2), "
                    "delivery decimal(6,2), ship_city string, ship_country string, ship_postal_code string")
    d = dt.date(2023, 1, 1)
    _write(spark, scratch, "order_headers",
           [(1, "K", 1, d, d, None, None, 1, 1.0, Decimal("1.00"), None, "c", "x", "1")], order_schema)
    line_schema = ("order_id bigint, product_id bigint, unit_price float, quantity int, discount float, "
                   "source_file string, delivered_at timestamp")
    # Made-up delivery files: 30 days, 31 days after the order, and one whose lines have no header.
    lines = [
        (1, 1, 1.0, 1, 0.0, "f30.csv", dt.datetime(2023, 1, 31, 23, 0)),
        (1, 1, 1.0, 1, 0.0, "f31.csv", dt.datetime(2023, 2, 1, 0, 30)),
        (1, 2, 1.0, 1, 0.0, "f31.csv", dt.datetime(2023, 2, 1, 0, 30)),
        (9, 1, 1.0, 1, 0.0, "orphan.csv", dt.datetime(2024, 1, 1)),
    ]
    _write(spark, scratch, "order_lines", lines, line_schema)
    got = [(r.source_file, r.rows, r.days_late) for r in reports.late_file_report(spark, scratch).collect()]
    assert got == [("f31.csv", 2, 31)]


def test_shipping_performance_counts_late_and_skips_unshipped(spark, scratch):
    from tessera.plans import reports

    schema = ("order_id bigint, customer_code string, employee_id int, order_date date, required_date date, "
              "shipped_date date, delivered_date date, ship_via smallint, freight float, subtotal decimal(19,2), "
              "delivery decimal(6,2), ship_city string, ship_country string, ship_postal_code string")
    day = dt.date
    rows = [
        (1, "K", 1, day(2020, 1, 1), day(2020, 1, 5), day(2020, 1, 6), None, 1, 1.0, Decimal("1"), None, "c", "x", "1"),
        (2, "K", 1, day(2020, 1, 1), day(2020, 1, 5), day(2020, 1, 3), None, 1, 1.0, Decimal("1"), None, "c", "x", "1"),
        (3, "K", 1, day(2020, 1, 1), day(2020, 1, 5), None, None, 1, 1.0, Decimal("1"), None, "c", "x", "1"),
        (4, "K", 1, day(2021, 1, 1), day(2021, 1, 5), day(2020, 12, 30), None, 2, 1.0, Decimal("1"), None, "c", "x", "1"),
    ]
    _write(spark, scratch, "order_headers", rows, schema)
    got = sorted(tuple(r) for r in reports.shipping_performance(spark, scratch).collect())
    assert got == [(1, 2020, 2, 1, 3.5), (2, 2021, 1, 0, -2.0)]


def test_category_total_is_apart_from_the_null_category(spark, scratch):
    from tessera.plans import reports

    _write(spark, scratch, "products", [_product(1, "A", "1.00", "Mens"), _product(2, "B", "1.00", None)], PRODUCT_SCHEMA)
    line_schema = ("order_id bigint, product_id bigint, unit_price float, quantity int, discount float, "
                   "source_file string, delivered_at timestamp")
    ts = dt.datetime(2024, 1, 1)
    # Made-up lines: one per product, and one for a product the catalogue lacks.
    _write(spark, scratch, "order_lines", [(1, 1, 2.0, 3, 0.5, "f", ts), (1, 2, 1.0, 4, 0.0, "f", ts),
                                           (1, 9, 1.0, 5, 0.0, "f", ts)], line_schema)
    got = sorted((r.category or "", r.is_total, r.units, r.revenue) for r in reports.category_sales(spark, scratch).collect())
    assert got == [("", False, 4, 4.0), ("", True, 7, 7.0), ("Mens", False, 3, 3.0)]

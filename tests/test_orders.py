"""Pseudonymous publication of orders. Accounts and the secret are made up for the test."""

from tessera.plans.orders import pseudonymous_tables


def test_pseudonyms_join_both_tables_and_need_the_secret(spark):
    accounts = spark.createDataFrame(
        [("ABC", "Owner", "Bern", None, "CH"), ("abc", "Buyer", "Graz", None, "AT")],
        "customer_code string, contact_title string, city string, region string, country string",
    )
    orders = spark.createDataFrame([(1, "ABC"), (2, "ABC"), (3, "abc"), (4, "gone"), (5, None)], "order_id long, customer_code string")
    orders = orders.selectExpr("*", "DATE'2024-01-01' AS order_date", "CAST(1 AS DECIMAL(19,2)) AS subtotal")

    def run(secret):
        named, placed = pseudonymous_tables(accounts, orders, secret)
        assert "customer_code" not in named.columns + placed.columns and secret.decode() not in placed._jdf.queryExecution().toString()
        return {r["city"]: r["account_token"] for r in named.collect()}, {r["order_id"]: (r["account_token"], r["account_country"]) for r in placed.collect()}

    named, placed = run(b"first made-up secret")
    assert placed[1] == placed[2] == (named["Bern"], "CH") and placed[3] == (named["Graz"], "AT")
    assert placed[4][1] is None and placed[5] == (None, None) and len({t for t, _ in placed.values()}) == 4
    assert run(b"first made-up secret") == (named, placed)
    assert not set(run(b"another made-up secret")[0].values()) & set(named.values())

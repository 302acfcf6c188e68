"""Accounts grouped by customer. All names are made up."""

import os
import random

from tessera.plans.accounts import group_duplicate_accounts

COLUMNS = "customer_code string, country string, company_name string, contact_name string"


def grouped(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "accounts.parquet"))
    return {r.customer_code: (r.leading_code, r.accounts) for r in group_duplicate_accounts(spark, folder).collect()}


def plain_groups(rows):
    """Merge account by account until nothing changes."""
    leader = {code: code for code, *_ in rows}
    while True:
        least = {}
        for code, country, *names in rows:
            for kind, name in enumerate(names):
                key = (country, kind, (name or "").strip(" ").lower())
                if country is not None and key[2]:
                    least[key] = min(least.get(key, leader[code]), leader[code])
        after = {}
        for code, country, *names in rows:
            keys = [(country, kind, (name or "").strip(" ").lower()) for kind, name in enumerate(names)]
            after[code] = min([leader[code], *[least[k] for k in keys if k in least]])
        if after == leader:
            sizes = list(leader.values())
            return {code: (to, sizes.count(to)) for code, to in leader.items()}
        leader = after


def test_a_chain_of_accounts_is_one_group(spark, scratch):
    # Neighbours share a company and a contact in turn; codes are dealt at random along the chain.
    codes = [f"K{i:04d}" for i in range(201)]
    random.Random(4).shuffle(codes)
    rows = [(code, "Noria", f"Company {i // 2}", f"Contact {(i + 1) // 2}") for i, code in enumerate(codes)]
    assert grouped(spark, scratch, rows) == {code: ("K0000", 201) for code in codes}


def test_names_link_within_country_and_kind_only(spark, scratch):
    rows = [
        ("A", "Noria", " Bright Mills ", "Ann Lee"),
        ("B", "Noria", "bright mills", "Bo Chan"),
        ("C", "Sudan", "Bright Mills", "Cy Dorn"),
        ("D", "Noria", "Cy Dorn", "  "),
        ("E", "Noria", "Other", ""),
        ("F", None, "Bright Mills", "Ann Lee"),
        ("G", "Noria", "Bright  Mills", None),
    ]
    got = grouped(spark, scratch, rows)
    assert got == {"A": ("A", 2), "B": ("A", 2), **{code: (code, 1) for code in "CDEFG"}}


def test_groups_equal_a_plain_merge(spark, scratch):
    rng = random.Random(9)
    rows = [(f"K{i:03d}", rng.choice(["Noria", "Belmora"]), f"Firm {rng.randrange(150)}", f"Name {rng.randrange(150)}") for i in range(200)]
    assert grouped(spark, scratch, rows) == plain_groups(rows)

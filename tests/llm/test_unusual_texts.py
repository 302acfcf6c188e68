"""Texts and columns that once slowed jobs down or hid results. All credentials and addresses here are made up."""

import random

import pytest

from tessera.llm.decontaminate import without_benchmark_copies
from tessera.llm.personal_data import STRETCH, fit_field, scan_personal_data
from tessera.llm.secret_scan import linked_parts, strong_spans, weak_parts


def test_long_text_without_spaces_is_read_once():
    long = "字" * 1_000_000
    assert not list(STRETCH.finditer(long))
    mixed = f"{long} ab1 word 2d e@f\n{long}7 x"
    assert [m[0][-6:] for m in STRETCH.finditer(mixed)] == ["ab1", "2d e@f", "字字字字字7"]


def test_very_many_addresses_in_one_stretch(spark):
    text = " ".join(f"user{i}@mail.example" for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    weights = fit_field(["call +49 30 1234567 now", "a1@b.example"])
    rows = {r["doc_id"]: r for r in scan_personal_data(docs, weights).collect()}
    assert rows[1]["n_email"] == 20_000 and rows[1]["n_likely"] == 0 and rows[2]["spans"] == ""


def test_short_part_inside_a_long_one_hides_nothing():
    secret = "aB3dE5gH7jK9mN1pQ3sT5v"
    text = f"https://host.example/?user=bob&next={'path.' * 60} {secret}"
    assert text.index(secret) - text.index("bob") > 200
    assert (text.index(secret), len(text), "random") in linked_parts(strong_spans(text), weak_parts(text))


@pytest.mark.parametrize("scope", [0, 5, 40])
def test_links_equal_a_comparison_of_all_parts(scope):
    rng = random.Random(scope)
    secrets, names = ("assign", "hex", "random"), ("access", "login", "endpoint")

    def spans(kinds, count):
        starts = [rng.randrange(600) for _ in range(count)]
        return [(s, s + rng.choice([3, 10, 150]), rng.choice(kinds)) for s in starts]

    for _ in range(200):
        strong, weak = spans(("assign", "hex", "access"), rng.randrange(3)), spans(("random", "login", "endpoint"), 6)
        want = [
            p for p in weak
            if not any(a < p[1] and b > p[0] for a, b, _ in strong)
            and any(a < p[1] + scope and b > p[0] - scope and kind in (names if p[2] in secrets else secrets) for a, b, kind in strong + weak)
        ]
        assert linked_parts(strong, weak, scope) == want


def test_benchmark_copies_go_whatever_the_columns_are_called(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words[:20])
    rows = [(1, f"before {item} behind", "a", "b", "c"), (2, " ".join(words[20:]), "a", "b", "c"), (None, item, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string, item string, run string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = without_benchmark_copies(docs, items)
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [rows[1]]


def test_edited_copy_is_found_beside_whole_ones(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(24)]
    docs = [(i, " ".join(words)) for i in range(3)]
    for i in range(100, 160):
        # Every fourth word is changed, so few runs of three are left.
        edited = [w if j % 4 != i % 4 else f"x{rng.randrange(10**6)}" for j, w in enumerate(words)]
        docs.append((i, " ".join(edited)))
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    left = without_benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert left.count() == 0

"""Ownership trees against a plain walk upwards. All ids are made up for the test."""

from __future__ import annotations

import random

import pytest

from builders import money
from quarterline.operators import customers as U
from quarterline.operators.hierarchy import topmost


def walked(owners: dict[str, str | None]) -> dict[str, str]:
    tops = {}
    for start in owners:
        way = [start]
        while True:
            up = owners.get(way[-1])
            if not up:
                tops[start] = way[-1]
                break
            if up in way:
                tops[start] = min(way[way.index(up):])
                break
            way.append(up)
    return tops


def found(spark, owners: list[tuple]) -> dict[str, str]:
    rows = topmost(spark.createDataFrame(owners, "id string, parent_id string")).collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: r.top for r in rows}


def test_deep_chains_circles_and_unknown_owners(spark):
    chain = {f"n{i:02}": f"n{i + 1:02}" for i in range(41)} | {"n41": "unknown"}
    circle = {"c3": "c1", "c1": "c2", "c2": "c0", "c0": "c3"} | {"t1": "c2", "t2": "t1", "t3": "t2"}
    others = {"self": "self", "below self": "self", "alone": None, "blank": "", "two": "deux", "deux": "two", "a lower": "two"}
    owners = chain | circle | others
    assert found(spark, [*owners.items(), (None, "n01"), ("alone", None)]) == walked(owners)
    assert found(spark, []) == {}


@pytest.mark.parametrize("seed", range(3))
def test_random_owners(spark, seed):
    rng = random.Random(seed)
    ids = [f"{i:03}" for i in range(120)]
    owners = {i: rng.choice([None, "", "missing", *rng.choices(ids, k=12)]) for i in ids}
    assert found(spark, list(owners.items())) == walked(owners)


def test_arr_rolls_up_and_accounts_count_once(spark):
    arr = spark.createDataFrame([(a, "2025-Q1", money(x)) for a, x in [("a", 100), ("a", 100), ("b", 0), ("c", 50), ("x", -5), (None, 0)]],
                                "account_id string, fiscal_quarter string, arr_amount decimal(38,15)")
    tops = topmost(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", None)], "id string, parent_id string"))
    assert {tuple(r) for r in U.arr_by_parent_customer(arr, tops).collect()} == {
        ("c", "2025-Q1", money(150), 2), ("x", "2025-Q1", money(-5), 0)}

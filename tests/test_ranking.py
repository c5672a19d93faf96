"""Numbers within groups, on made-up rows of which one group and value has most."""

from __future__ import annotations

from collections import defaultdict

import pytest

from quarterline.operators.ranking import number_in_groups


@pytest.mark.parametrize("parts", [1, 7])
def test_numbers_run_through_each_group_in_order(spark, parts):
    rows = [("hot", "b", i) for i in range(500)] + [("hot", "a", 1), ("hot", "c", 1), ("hot", None, 1), (None, "x", 1), (None, "x", 2), ("cold", "z", 1)]
    got = defaultdict(list)
    for r in number_in_groups(spark.createDataFrame(rows, "g string, o string, v int"), "g", "o", "number", "size", parts).collect():
        got[r.g].append((r.number, r.size, r.o or ""))
    assert {g: len(v) for g, v in got.items()} == {"hot": 503, None: 2, "cold": 1}
    for group in got.values():
        group.sort()
        assert [(n, size) for n, size, _ in group] == [(i + 1, len(group)) for i in range(len(group))]
        assert [o for *_, o in group] == sorted(o for *_, o in group)

"""Groups of linked licences, against a plain union-find."""

from __future__ import annotations

import random

from conftest import data_dir
from flowkit.operators.groups import components
from flowkit.plans import rides
from flowkit.tables import load


def expected(pairs) -> set[tuple]:
    """(kind, license, group_id, group_size) for (cab, driver) pairs."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for cab, driver in pairs:
        find(("cab", cab))
        if driver is not None:
            a, b = sorted((find(("cab", cab)), find(("driver", driver))))
            parent[b] = a
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    return {(*node, root[1], len(group)) for root, group in members.items() for node in group}


def test_groups_of_chains_stars_and_lone_cabs(spark, tmp_path):
    rnd = random.Random(2)
    pairs = [(f"T{i:03}", f"D{i + step:03}") for i in range(60) for step in (0, 1)]  # one long chain
    pairs += [("HUB", f"X{i}") for i in range(200)] + [("same", "same"), ("cab:1", "driver:1"), ("Ä", None), ("", "D900")]
    pairs += [(f"R{rnd.randrange(90)}", rnd.choice([None, f"S{rnd.randrange(90)}"])) for _ in range(120)]
    pairs += pairs[:50]
    rnd.shuffle(pairs)
    spark.createDataFrame(pairs, "cab_license string, driver_license string").write.parquet(f"{tmp_path}/ride_events.parquet")
    got = [tuple(r) for r in rides.license_groups(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(pairs)


def test_groups_of_landed_rides(spark):
    root = data_dir("sf0.01")
    pairs = [tuple(r) for r in load(spark, root, "ride_events").select("cab_license", "driver_license").collect()]
    got = [tuple(r) for r in rides.license_groups(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(pairs)


def test_no_links_no_groups(spark):
    assert components(spark.createDataFrame([], "a string, b string")).collect() == []

from __future__ import annotations

import random

from lakehaul.audits.lineage import trace_lineage
from lakehaul.operators.frames import create_local_dataframe
from tests.support import to_multiset, session_settings


def test_long_branching_lineage_matches_sequential_traversal(spark, as_if_large):
    rng = random.Random(5)
    versions = [
        (version_id, "chain", version_id - 1 if version_id else None)
        for version_id in range(4000)
    ]
    versions += [
        (version_id, "bush", version_id - rng.choice([1, 1, 1, 2, 50, 900]))
        for version_id in range(5000, 8000)
    ]
    versions += [
        (9000, "loop", 9001),
        (9001, "loop", 9000),
        (9002, "loop", 9002),
        (9003, "alien", 3999),
    ]

    targets = {version_id: target for version_id, target, _ in versions}
    parents, lineage = {}, {}
    for version_id, target, base_id in versions:
        if targets.get(base_id) == target and base_id < version_id:
            parents[version_id] = base_id
            root, depth, is_broken = lineage[base_id]
            lineage[version_id] = root, depth + 1, is_broken
        else:
            lineage[version_id] = version_id, 0, base_id is not None
    reachable = set()
    for version_id in {
        target: version_id for version_id, target, _ in versions
    }.values():
        while version_id is not None:
            reachable.add(version_id)
            version_id = parents.get(version_id)

    versions_df = create_local_dataframe(
        spark, versions, "version_id bigint, target_name string, base_version_id bigint"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        actual = to_multiset(trace_lineage(versions_df))
    assert actual == to_multiset(
        (key, target, *lineage[key], key in reachable)
        for key, target in targets.items()
    )

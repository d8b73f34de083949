"""Connected components against a brute-force search, with and without nodes that count as hot."""

from __future__ import annotations

import random

import pytest

from reelgrid.llm.components import connected_components


@pytest.mark.parametrize("hot_rows", [10, 1_000_000])
def test_equals_brute_force(spark, hot_rows):
    # A star with 120 rays, a path in mixed order, random pairs, a loop and a repeated edge.
    path = random.Random(3).sample(range(200, 240), 40)
    edges = [(5, n) for n in range(20, 140)] + list(zip(path, path[1:])) + [(7, 7), (5, 20), (20, 5)]
    edges += [tuple(random.Random(n).sample(range(300, 400), 2)) for n in range(45)]
    root = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), hot_rows).collect()
    assert {r.node: r.root for r in found} == root and len(found) == len(root)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_small_graph_takes_few_tasks(spark):
    kept = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    context = spark.sparkContext
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        context.setJobGroup("small-graph", "components of a path")
        found = connected_components(spark.createDataFrame([(n, n + 1) for n in range(60)], "a long, b long"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in kept.items():
            spark.conf.set(name, value)
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("small-graph") for stage in status.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for info in map(status.getStageInfo, stages) if info and info.numCompletedTasks]
    assert sum(tasks) / len(tasks) < 25  # the mean stage: most steps use a task a core, not one for each shuffle partition
    assert {r.root for r in found.collect()} == {0}

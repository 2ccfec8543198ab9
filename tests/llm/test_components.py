"""Connected components of small and large graphs."""

import pytest

from quillspark.llm import components


@pytest.mark.parametrize("task_links", [100_000, 1])
def test_a_small_graph_is_joined_in_few_tasks(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    # A chain, a hub with its neighbours, and a link that comes twice and the other way round.
    links = [(i, i + 1) for i in range(20)] + [(150, i) for i in range(100, 150)] + [(201, 200), (201, 200), (200, 201)]
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(2 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = components.connected_components(spark.createDataFrame(links, "doc_id bigint, other bigint"))
        tasks = len(found.inputFiles())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 151)} | {201: 200}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert 0 < tasks <= (cores if task_links > 1 else 2 * cores)

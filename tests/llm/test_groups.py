import random
import re
from itertools import pairwise
from pathlib import Path

import pytest

from panewright.llm import frames, groups
from panewright.llm.frames import Workspace, bounded_sample
from panewright.llm.groups import merge_groups
from panewright.storage import get_shared_root
from tests.llm.support import connected_components, get_optimized_plan, table


def test_labels_chains_stars_and_isolated_nodes_with_min_node_id(spark):
    nodes = random.Random(1).sample(range(-300, 300), 400)
    edges = [*pairwise(nodes[:60]), *((nodes[60], leaf) for leaf in nodes[61:300])]
    edges += [(nodes[300], nodes[301])] * 2 + [(nodes[302], nodes[302])]
    members = table(spark, zip(nodes, nodes), "node long, group long")
    with Workspace(spark) as workspace:
        merged = merge_groups(
            members, table(spark, edges, "one long, other long"), workspace
        ).collect()
    assert sorted(merged) == sorted(connected_components(nodes, edges).items())


def test_small_edge_set_needs_no_extra_iterations(spark, monkeypatch):
    members = table(spark, zip(range(3000), range(3000)), "node long, group long")
    edges = table(spark, pairwise(range(3000)), "one long, other long")
    save_calls, save = [], Workspace.save
    monkeypatch.setattr(
        Workspace, "save", lambda *args: save_calls.append(args) or save(*args)
    )
    with Workspace(spark) as workspace:
        merged = merge_groups(members, edges, workspace).collect()
    assert sorted(merged) == [(node, 0) for node in range(3000)]
    assert len(save_calls) <= 8


@pytest.mark.parametrize("bound", [0, 20])
def test_iterates_until_edge_count_is_within_bound(spark, monkeypatch, bound):
    members = table(spark, zip(range(100), range(100)), "node long, group long")
    edges = table(
        spark, [*pairwise(range(70)), *pairwise(range(70, 100))], "one long, other long"
    )
    edge_counts, roots = [], groups._roots
    monkeypatch.setattr(groups, "LAST_LINKS", bound)
    monkeypatch.setattr(
        groups, "_roots", lambda df: edge_counts.append(df.count()) or roots(df)
    )
    with Workspace(spark) as workspace:
        merged = merge_groups(members, edges, workspace).collect()
    assert sorted(merged) == [(node, 0 if node < 70 else 70) for node in range(100)]
    assert sum(edge_counts) <= bound


def test_workspace_removes_files_and_restores_config(spark):
    before = set(get_shared_root(spark).names()), dict(spark.conf.getAll)
    with Workspace(spark) as workspace:
        assert workspace.save(spark.range(3)).count() == 3
    assert (set(get_shared_root(spark).names()), dict(spark.conf.getAll)) == before


def test_workspace_releases_freed_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    status_path = Path(spark._jvm.java.io.File("/proc/self/status").getCanonicalPath())

    def get_rss_bytes() -> int:
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    with Workspace(spark):
        blocks = [platform.allocateMemory(block_size) for _ in range(2000)]
        for block in blocks:
            platform.copyMemory(None, blocks[0], None, block, block_size)
        # Keep some blocks allocated so the allocator cannot trim the heap on its own.
        in_use = set(blocks[49::50])
        for block in set(blocks) - in_use:
            platform.freeMemory(block)
        rss_before = get_rss_bytes()
    released_bytes = rss_before - get_rss_bytes()
    for block in in_use:
        platform.freeMemory(block)
    assert released_bytes > len(blocks) * block_size / 2


def test_broadcasts_only_tables_within_size_limit(spark):
    assert "broadcast" in get_optimized_plan(
        spark.range(9).join(frames.hint_lookup_join(spark.range(9)), "id")
    )
    large_df = frames.hint_lookup_join(spark.range(9), frames.MAX_BROADCAST_BYTES)
    assert "broadcast" not in get_optimized_plan(spark.range(9).join(large_df, "id"))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    left, right = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 50) for n in (1, 7)
    )
    assert left.collect() == right.collect()
    assert left.count() == 50

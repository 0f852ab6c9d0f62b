import random

from termloom.operators.graph import connected_components, nearest_seeds
from termloom.runtime import local_table
from tests.brute_force.data import group_by
from tests.brute_force.published import find_connected_components
from tests.helpers import assert_same_rows, collect_rows, settings


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 800)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ] + [(9999, 9999)]
    rng.shuffle(edges)
    # Disable partition coalescing so no task sees enough edges to resolve a component locally.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = collect_rows(
            connected_components(local_table(spark, edges, "a bigint, b bigint"))
        )
    components = [
        sorted(node for node, _ in rows)
        for rows in group_by(assignments, lambda row: row[1]).values()
    ]
    assert sorted(components) == sorted(map(sorted, find_connected_components(edges)))


def test_nearest_seed_is_chosen_by_hop_count_then_name(spark, either_scale):
    nodes_by_group = {
        "1": "Ya",
        "2": "abc",
        "3": "Xd",
        "4": "db",
        "5": "ce",
        "6": "fg",
        "7": "Z",
    }
    rows = [(node, group) for group, nodes in nodes_by_group.items() for node in nodes]
    rows += [(f"e{n}", "5") for n in range(20)]
    rows += [(node, f"8{n}") for node in "ac" for n in range(20)]
    memberships_df = local_table(spark, rows, "node string, via string")
    reachable = [
        ("a", "Y", 1),
        ("d", "X", 1),
        ("b", "X", 2),
        ("c", "Y", 2),
        ("e", "Y", 3),
    ]
    assert_same_rows(
        nearest_seeds(
            memberships_df,
            memberships_df.where("node IN ('X', 'Y', 'Z')"),
            hops_per_pass=2,
        ),
        [(seed, seed, 0) for seed in "XYZ"]
        + reachable
        + [(f"e{n}", "Y", 3) for n in range(20)],
    )


def test_long_chain_triggers_few_spark_jobs_per_hop(spark):
    rows = [(node + step, node) for node in range(200) for step in (0, 1)]
    memberships_df = local_table(spark, rows, "node int, via int")
    sc = spark.sparkContext
    sc.setJobGroup("chain", "a long chain")
    try:
        result_df = nearest_seeds(memberships_df, memberships_df.where("node = 0"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("chain")) < 4 * 200
    assert_same_rows(result_df, [(node, 0, node) for node in range(201)])

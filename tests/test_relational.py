"""Test the relational operators against brute-force results and under data skew."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderloom.operators import customer_clusters
from orderloom.operators.next_event import with_next_event
from orderloom.operators.relational import (
    keep_greatest,
    lookup,
    with_grand_total,
    with_running_total,
)
from tests.samples import at, create_dataframe, settings, collect_sorted_tuples

EAGER_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_keep_greatest_orders_by_code_point_with_nulls_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, "Z", None),
        (1, "a", None),
        (2, chr(0xFFFF), "x"),
        (2, "🙂", "y"),
    ]
    assert collect_sorted_tuples(
        keep_greatest(
            create_dataframe(spark, "id int, a string, b string", rows), ["id"]
        )
    ) == [rows[2], rows[4]]


def test_lookup_between_aggregations_uses_skew_join(spark, capsys):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    with settings(spark, EAGER_SKEW_HANDLING):
        per_key_df = (
            lookup(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("count").alias("n"), F.max("payload").alias("p"))
        )
        total_df = per_key_df.agg(F.sum("n"), F.max("p"))
        assert total_df.collect()[0][0] == 60_000
    total_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_running_totals_continue_across_range_partitions(spark):
    values = random.Random(1).choices(range(-5, 20), k=300)
    ranked = sorted(enumerate(values), key=lambda row: (-row[1], row[0]))
    expected = zip(
        itertools.count(1),
        (key for key, _ in ranked),
        itertools.accumulate(value for _, value in ranked),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_dataframe(spark, "id int, value int", enumerate(values))
        df = with_running_total(df, [F.desc("value"), F.asc("id")], "value")
        assert collect_sorted_tuples(df, "position", "id", "running_total") == list(
            expected
        )


def test_grand_total_row_is_added_for_empty_input(spark):
    empty_df = create_dataframe(spark, "label string, count bigint, peak int", [])
    assert collect_sorted_tuples(
        with_grand_total(empty_df, "label", maxima=["peak"])
    ) == [("ALL", 0, None)]


@pytest.mark.parametrize("strictly_later", [False, True])
def test_next_event_matches_brute_force_search(spark, strictly_later):
    rng = random.Random(2)
    anchors, events = (
        [(rng.choice("aaabc"), at(rng.randrange(400) / 4), n) for n in range(150)]
        for _ in range(2)
    )
    max_gap = timedelta(hours=2)

    def find_next_event_id(key, time):
        candidates = [
            (t, n) for k, t, n in events if k == key and time <= t <= time + max_gap
        ]
        return min(
            (event for event in candidates if event[0] > time or not strictly_later),
            default=(None, None),
        )[1]

    result_df = with_next_event(
        create_dataframe(spark, "key string, asked timestamp, id int", anchors),
        create_dataframe(spark, "key string, happened timestamp, event_id int", events),
        ["key"],
        anchor_time="asked",
        event_time="happened",
        within=max_gap,
        strictly_later=strictly_later,
    )
    assert collect_sorted_tuples(result_df, "id", "next_event.event_id") == [
        (n, find_next_event_id(key, time)) for key, time, n in anchors
    ]


def test_connected_components_converges_quickly_on_long_chains_and_random_edges(
    spark, monkeypatch
):
    rng = random.Random(3)
    shuffled_chain = rng.sample(range(1000, 1500), 500)
    random_edges = [rng.sample(range(2000, 2400), 2) for _ in range(250)]
    edges = [
        *itertools.pairwise(range(500)),
        *itertools.pairwise(shuffled_chain),
        *random_edges,
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    iterations = []
    large_star = customer_clusters._large_star
    monkeypatch.setattr(
        customer_clusters,
        "_large_star",
        lambda df: iterations.append(1) or large_star(df),
    )
    edges_df = create_dataframe(
        spark, "node int, root int", [(max(edge), min(edge)) for edge in edges]
    )
    result_df = customer_clusters.connected_components(edges_df)
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert len(iterations) <= 12

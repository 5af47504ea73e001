from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from driftboard.operators import graph
from driftboard.plans import network
from driftboard.sources import parquet
from driftboard.sources.schemas import DOUBLE, INT, STRING, build_struct
from tests.comparison import collect_records, collect_rows, run_named_query


def floyd_warshall(edges):
    """Compute all-pairs shortest paths with Floyd-Warshall, comparing by cost, then hop count."""
    distances = defaultdict(dict)
    for origin, target, cost in sorted(edges, reverse=True):
        distances[origin][target] = (cost, 1)
    for via, from_via in distances.items():
        for origin, from_origin in distances.items():
            for target in from_via.keys() - {origin} if via in from_origin else ():
                candidate = tuple(
                    a + b for a, b in zip(from_origin[via], from_via[target])
                )
                from_origin[target] = min(candidate, from_origin.get(target, candidate))
    return sorted(
        (a, b, *distance)
        for a, from_origin in distances.items()
        for b, distance in from_origin.items()
    )


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 999)), (300, 300)]
    edges_df = parquet.create_small_df(spark, edges, build_struct(a=INT, b=INT))
    component_by_node = dict(
        collect_rows(graph.connected_components(edges_df, "a", "b"))
    )
    assert component_by_node == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(501, 1000), 500
    )


@pytest.mark.parametrize("n_shortcuts", [2, 30])
def test_shortest_paths_match_floyd_warshall_on_sparse_and_dense_graphs(
    spark, n_shortcuts
):
    rng = Random(2)
    shortcuts = {tuple(rng.sample("ABCDEFGHIJKL", 2)) for _ in range(n_shortcuts)}
    node_pairs = sorted({*pairwise("ABCDEFGHIJKLMNOPQRS"), *shortcuts})
    edges = [(*pair, rng.choice([1.0, 1.5, 2.0, 3.0])) for pair in node_pairs]
    edges_df = parquet.create_small_df(
        spark, edges, build_struct(origin=STRING, target=STRING, cost=DOUBLE)
    )
    assert collect_rows(graph.shortest_paths(edges_df)) == floyd_warshall(edges)


def test_travel_times_are_shortest_paths_over_segments_observed_at_least_twice(
    spark, data_dir
):
    segments = collect_records(run_named_query(data_dir, "segment_run_times"))
    edges = [
        (s.from_naptan_id, s.to_naptan_id, s.p50_s) for s in segments if s.n_legs >= 2
    ]
    assert edges
    assert collect_rows(
        network.network_travel_times(spark, data_dir)
    ) == floyd_warshall(edges)

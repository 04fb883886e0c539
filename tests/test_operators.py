"""Test the distributed operators against brute-force references on heavily skewed inputs."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.operators import frequent, neighbours, overlap
from pagetide.operators.calendar import Calendar
from pagetide.operators.graph import connected_components, resolve_pointer_chains
from pagetide.operators.ordering import (
    SMALL_GROUP_SETTING,
    Desc,
    with_row_numbers,
    with_previous_value,
    with_running_totals,
    top_n_by_any_order,
    top_n_per_group,
)
from tests.support import assert_rows_equal, create_dataframe, march, get_physical_plan

ROW_SCHEMA = "shelf string, id int, score double, amount bigint"


@pytest.fixture(params=[False, True], ids=["whole", "sliced"])
def sliced(request, setting):
    if request.param:
        setting(SMALL_GROUP_SETTING, 1)
        setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    return request.param


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    group_keys = ["hot"] * 10 + [None] * 5 + list("abcde")
    scores = [None] * 3 + [0.0] * 3 + [-1.5, 2.0, 1e300]
    return [
        (
            rng.choice(group_keys),
            i,
            rng.choice(scores),
            rng.choice([None, -2, 1, 2**40]),
        )
        for i in range(3000)
    ]


def group_rows(rows, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        groups[row[0]].append(row)
    return groups.values()


def best_first(row):
    return row[2] is None, -(row[2] or 0), row[1]


def reference_row_numbers(rows, sort_key):
    return {
        row: row_number
        for group in group_rows(rows, sort_key)
        for row_number, row in enumerate(group, start=1)
    }


def test_assigns_row_numbers_for_two_orderings(spark, sliced, skewed_rows):
    result_df = with_row_numbers(
        create_dataframe(spark, skewed_rows, ROW_SCHEMA),
        ["shelf"],
        best=[Desc("score"), "id"],
        last=[Desc("id")],
    )
    score_ranks = reference_row_numbers(skewed_rows, best_first)
    id_ranks = reference_row_numbers(skewed_rows, lambda row: -row[1])
    assert ("_slice" in get_physical_plan(result_df)) == sliced
    assert_rows_equal(
        result_df, [(*row, score_ranks[row], id_ranks[row]) for row in skewed_rows]
    )


def test_running_totals(spark, sliced, skewed_rows):
    df = create_dataframe(spark, skewed_rows, ROW_SCHEMA)
    result_df = with_running_totals(
        df, ["shelf"], [Desc("score"), "id"], total=F.col("amount")
    )
    expected = [
        (*row, total)
        for group in group_rows(skewed_rows, best_first)
        for row, total in zip(group, itertools.accumulate(row[3] or 0 for row in group))
    ]
    assert_rows_equal(result_df, expected)


def test_previous_values_include_nulls(spark, sliced, skewed_rows):
    result_df = with_previous_value(
        create_dataframe(spark, skewed_rows, ROW_SCHEMA),
        ["shelf"],
        ["id"],
        "amount",
        "before",
    )
    expected = [
        (*row, previous_amount)
        for group in group_rows(skewed_rows, lambda row: row[1])
        for row, previous_amount in zip(group, [None, *(row[3] for row in group)])
    ]
    assert_rows_equal(result_df, expected)


def test_hot_key_with_tied_scores_is_spread_across_partitions(spark, setting):
    setting(SMALL_GROUP_SETTING, 1000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(80_000).withColumns({"shelf": F.lit("hot"), "score": F.lit(1)})
    ranked_df = with_row_numbers(df, ["shelf"], place=[Desc("score"), "id"])
    partition_counts = (
        ranked_df.filter(F.col("place") == F.col("id") + 1)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 80_000
    assert max(row["count"] for row in partition_counts) < 80_000 / 4


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_and_overall(spark, skewed_rows, limit):
    df = create_dataframe(spark, skewed_rows, ROW_SCHEMA)
    result_df = top_n_per_group(df, ["shelf"], [Desc("score"), "id"], limit)
    assert ("WindowGroupLimit" in get_physical_plan(result_df)) == (limit == 3)
    assert_rows_equal(
        result_df,
        [
            (*row, rank)
            for row, rank in reference_row_numbers(skewed_rows, best_first).items()
            if rank <= limit
        ],
    )
    expected_overall = [
        (*row, rank)
        for rank, row in enumerate(sorted(skewed_rows, key=best_first)[:limit], start=1)
    ]
    assert_rows_equal(
        top_n_per_group(df, [], [Desc("score"), "id"], limit), expected_overall
    )


@pytest.mark.parametrize("limit", [1, 7, 500])
def test_top_n_by_any_order_returns_exact_rank_for_each_ordering(
    spark, sliced, skewed_rows, limit
):
    keyed_rows = [row for row in skewed_rows if row[0] is not None]
    score_ranks = reference_row_numbers(keyed_rows, best_first)
    amount_ranks = reference_row_numbers(
        keyed_rows, lambda row: (row[3] is not None, row[3] or 0, row[1])
    )
    orderings = {"by_score": [Desc("score"), "id"], "by_amount": ["amount", "id"]}
    expected = [(*row, score_ranks[row], amount_ranks[row]) for row in keyed_rows]
    result_df = top_n_by_any_order(
        create_dataframe(spark, keyed_rows, ROW_SCHEMA), ["shelf"], limit, **orderings
    )
    assert_rows_equal(result_df, [row for row in expected if min(row[-2:]) <= limit])


@pytest.mark.parametrize("lookup_days", [1, 100])
def test_calendar_positions_skip_gaps(spark, monkeypatch, lookup_days):
    monkeypatch.setattr("pagetide.operators.calendar.MAX_LOOKUP_DAYS", lookup_days)
    calendar = Calendar.of(
        create_dataframe(
            spark, [(march(4),), (march(2),), (None,), (march(2),)], "date date"
        )
    )
    dates_df = create_dataframe(
        spark, [(march(day),) for day in range(1, 6)], "date date"
    )
    position = calendar.position(F.col("date"))
    expected = [
        (march(2), 0, march(4)),
        (march(4), 1, None),
        *((march(day), None, None) for day in (1, 3, 5)),
    ]
    assert_rows_equal(
        dates_df.select("date", position, calendar.date_at(position + 1)), expected
    )


def test_resolves_pointer_chains_and_detects_cycles(spark):
    rng = random.Random(5)
    pointers = {node: node + 1 for node in range(64)} | {
        node: rng.randrange(100, 210) for node in range(100, 200)
    }
    pointers |= {300: 300, 301: 302, 302: 303, 303: 301, 304: 301} | dict.fromkeys(
        range(400, 900), 0
    )

    def resolve_chain(start):
        node, visited = start, set()
        while node in pointers and node not in visited:
            visited.add(node)
            node = pointers[node]
        return (start, None, None) if node in visited else (start, node, len(visited))

    assert_rows_equal(
        resolve_pointer_chains(
            create_dataframe(spark, pointers.items(), "node int, target int")
        ),
        map(resolve_chain, pointers),
    )


def reference_connected_components(edges) -> list[tuple]:
    components: list[set] = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_connected_components_of_path_and_star_graphs(spark, setting, links_per_task):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(2)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    rng.shuffle(edges)
    assert_rows_equal(
        connected_components(
            create_dataframe(spark, edges, "a int, b int"), links_per_task
        ),
        reference_connected_components(edges),
    )


@pytest.mark.parametrize("sizes", [(3, 7), (6, 24)])
def test_similar_set_components_match_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr("pagetide.operators.meetings.TILE_MEMBERS", 4)
    rng = random.Random(11)
    base_sets = [set(rng.sample(range(40), rng.randint(*sizes))) for _ in range(40)]
    variants = {
        frozenset(rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randint(0, 7))))
        for _ in range(400)
    }
    sets = dict(enumerate(sorted(map(sorted, variants))))
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if (shared_count := len({*sets[a]} & {*sets[b]})) >= 3
        and 5 * shared_count >= 3 * len({*sets[a], *sets[b]})
    ]
    thresholds = overlap.OverlapThresholds(3, Fraction(3, 5))
    edges = (
        overlap.link_similar_sets(
            create_dataframe(spark, sets.items(), "id int, items array<int>"),
            thresholds,
        )
        .distinct()
        .collect()
    )
    assert_rows_equal(
        reference_connected_components(edges),
        reference_connected_components(similar_pairs),
    )


def test_near_duplicate_sets_avoid_quadratic_edge_count(spark):
    near_duplicates = [(n, [1, 2, 3, 4, 100 + n]) for n in range(500)] + [
        (-n, [*range(10, 24), 100 + n]) for n in range(1, 501)
    ]
    sets_df = create_dataframe(spark, near_duplicates, "id int, items array<int>")
    edges_df = overlap.link_similar_sets(
        sets_df, overlap.OverlapThresholds(3, Fraction(3, 5))
    )
    assert edges_df.count() < 30 * len(near_duplicates)


def test_dissimilar_sets_in_hot_bucket_are_not_paired(spark, monkeypatch):
    candidate_dfs = []
    original_fn = overlap.unconnected_pairs
    monkeypatch.setattr(
        overlap,
        "unconnected_pairs",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    # Each set has 11 shared and 5 unique items, so all land in the same bucket but no pair meets the Jaccard threshold.
    dissimilar_sets = [
        (n, [*range(11), *range(100 + 5 * n, 105 + 5 * n)]) for n in range(600)
    ]
    near_duplicates = [(-n, items[:-1]) for n, items in dissimilar_sets[1:4]]
    sets_df = create_dataframe(
        spark, dissimilar_sets + near_duplicates, "id int, items array<int>"
    )
    edges = overlap.link_similar_sets(
        sets_df, overlap.OverlapThresholds(3, Fraction(3, 5))
    ).collect()
    assert_rows_equal(
        reference_connected_components(edges), [(n, -n) for n in (1, 2, 3)]
    )
    assert candidate_dfs[0].count() < len(dissimilar_sets)


def test_heavy_hitter_error_bounds_hold_when_summaries_overflow(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    monkeypatch.setattr(frequent, "BUFFER_ROWS", 300)
    rng = random.Random(4)
    entries = [
        (rng.randrange(3), str(int(rng.paretovariate(0.25))), rng.randint(0, 9))
        for _ in range(20_000)
    ]
    exact_weights, group_totals = Counter(), Counter()
    for group, item, weight in entries:
        exact_weights[group, item] += weight
        group_totals[group] += weight
    heavy_hitters = frequent.find_heavy_hitters(
        create_dataframe(spark, entries, "group int, item string, weight int"),
        0.03,
        0.02,
    ).collect()
    assert {
        key
        for key, weight in exact_weights.items()
        if weight >= 0.03 * group_totals[key[0]]
    } <= {row[:2] for row in heavy_hitters}
    assert any(
        estimate < exact_weights[group, item]
        for group, item, estimate, _ in heavy_hitters
    )
    for group, item, estimate, total in heavy_hitters:
        assert total == group_totals[group]
        assert (
            0.01 * total
            <= estimate
            <= exact_weights[group, item]
            <= estimate + 0.02 * total
        )


@pytest.mark.parametrize("row_count", [2, 4, 600])
def test_nearest_neighbours_with_duplicate_vectors_and_tiling(
    spark, monkeypatch, row_count
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    vectors = np.random.default_rng(1).normal(size=(row_count, 12))
    vectors[: row_count // 3] = vectors[0]
    rows = [(str(key), list(enumerate(row))) for key, row in enumerate(vectors)]
    vectors_df = create_dataframe(
        spark, rows, "key string, cells array<struct<position: int, value: double>>"
    )
    result_rows = neighbours.nearest_neighbours(vectors_df, 12).collect()

    exact_correlations = np.corrcoef(vectors)
    k = min(5, row_count - 1)
    np.fill_diagonal(exact_correlations, -2)
    thresholds = np.sort(exact_correlations, axis=1)[:, -k] - 0.02
    assert (
        len({(row.key, row.neighbour) for row in result_rows})
        == len(result_rows)
        == row_count * k
    )
    assert all(
        row.correlation
        == pytest.approx(exact_correlations[int(row.key), int(row.neighbour)])
        for row in result_rows
    )
    assert (
        np.mean([row.correlation >= thresholds[int(row.key)] for row in result_rows])
        >= 0.85
    )

"""Tests comparing mixing targets with iterative redistribution and quota splits with the hypergeometric distribution."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagetide.llm import quota_tree
from pagetide.llm.mixing import (
    MixSettings,
    cycled_weights,
    fixed_weights,
    mix_report,
    plan_mix,
)
from pagetide.llm.quota_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    uses_python_udf,
    with_extra_columns,
    split_words,
    write_corpus,
)
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    read_table_rows,
)


def reference_mixing_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            [3, 1, 2] * len(sizes),
        )
    )
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: 2.0 * sizes[s] if s in capped else per_weight * weights[s] for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, sample, tmp_path):
    texts = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample, "documents")
    ]
    texts += [(*text, None) for text in edge_case_texts()] + [
        (-20, "", "empty"),
        (-21, "a b", "😀"),
        (-22, "c", "￿"),
    ]
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for _, text, source in texts:
        sizes[source] += len(split_words(text))
        max_doc_words[source] = max(max_doc_words[source], len(split_words(text)))
    targets = reference_mixing_targets(sizes)
    source_by_id = {doc_id: source for doc_id, _, source in texts}

    report = mix_report(spark, write_corpus(tmp_path, texts))
    rows = report.collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(i, len(split_words(text)), sizes[s], targets[s]) for i, text, s in texts],
    )
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source_by_id[row.doc_id]] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_words[source] / 2
        for source in sizes
    )
    assert not uses_python_udf(report) and not re.search(
        r"BroadcastHashJoin .*draw#", get_physical_plan(report)
    )


def test_shards_are_balanced_and_interleaved_regardless_of_partitioning(spark, setting):
    texts = [
        (n, "word " * 10, "hot" if n < 1200 else "cold" if n < 1500 else "unwanted")
        for n in range(1600)
    ]
    weights = fixed_weights({"hot": 1, "cold": 1})
    settings = MixSettings(volume=1.0, max_epochs=3, block_words=20, min_shards=8)

    def collect_mix(rows):
        docs = with_extra_columns(documents(spark, rows), "identity doc shard size")
        mixed_df = plan_mix(docs, weights, settings).apply(docs)
        return mixed_df.select("shard", "doc_id", "epoch", "source", "size").collect()

    rows = collect_mix(texts)
    assert Counter((row.source, row.epoch) for row in rows) == {
        ("hot", 0): 800,
        ("cold", 0): 300,
        ("cold", 1): 300,
        ("cold", 2): 200,
    }
    assert len(set(row[1:3] for row in rows)) == len(rows) and {
        row.size for row in rows
    } == {"extra"}
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(8), 200)
    assert sum(
        prev_row.source != next_row.source for prev_row, next_row in zip(rows, rows[1:])
    ) > 0.4 * len(rows)
    setting("spark.sql.shuffle.partitions", 3)
    rerun_rows = collect_mix(random.Random(1).sample(texts, len(texts)))
    assert sorted(rerun_rows, key=lambda row: row.shard) == sorted(
        rows, key=lambda row: row.shard
    )


@pytest.mark.parametrize(
    "population, marked, drawn", [(20, 7, 10), (10, 9, 5), (3000, 900, 1500), (4, 4, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    arguments = (F.lit(number).cast("long") for number in (population, marked, drawn))
    observed = Counter(
        count
        for (count,) in spark.range(3000)
        .select(sample_hypergeometric(*arguments, F.col("id")))
        .collect()
    )
    cdf_error = 0.0
    for count in range(drawn + 1):
        combinations = math.comb(marked, count) * math.comb(
            population - marked, drawn - count
        )
        cdf_error += observed[count] / 3000 - combinations / math.comb(
            population, drawn
        )
        assert abs(cdf_error) < 0.03 and (combinations or not observed[count])


@pytest.mark.parametrize("sources_per_tree, max_difference", [(1024, 1), (2, 3)])
def test_shard_ranges_are_disjoint_and_sum_to_quotas(
    spark, monkeypatch, sources_per_tree, max_difference
):
    monkeypatch.setattr(quota_tree, "SOURCES_PER_TREE", sources_per_tree)
    quotas = {"a": 16_000, "b": 9001, None: 600, "d": 1, "none": 0}
    allocations = split_quotas(
        create_dataframe(spark, quotas.items(), "source string, blocks bigint"),
        len(quotas),
        levels=8,
    ).collect()
    block_indices = defaultdict(list)
    shard_sizes = Counter()
    for allocation in allocations:
        block_indices[allocation.source] += range(
            allocation.first, allocation.first + allocation.blocks
        )
        shard_sizes[allocation.shard] += allocation.blocks
    assert all(
        sorted(block_indices[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        set(shard_sizes) == set(range(256))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= max_difference
    )
    if max_difference == 1:
        variance = statistics.pvariance(
            [
                allocation.blocks
                for allocation in allocations
                if allocation.source == "a"
            ]
        )
        assert variance == pytest.approx(100 * 0.625 * 0.375, rel=0.3)


def test_handles_empty_input(spark):
    plan = plan_mix(documents(spark, []), cycled_weights())
    assert plan.documents.collect() == plan.apply(documents(spark, [])).collect() == []

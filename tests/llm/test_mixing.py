import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratioquant.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    permute_index,
    plan_mix,
)
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from ratioquant.sources.tables import create_local_df
from tests.builders import settings
from tests.comparison import explain_plan
from tests.llm.corpus import conflicting_columns_preserved, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, source string, text string"
MIX_RULE = MixConfig(volume=1.5, max_epochs=2, block_words=8, shard_blocks=50)
SOURCE_WEIGHTS = {"big": 1.0, "middle": 1.0, "small": 5.0, None: 1.0}
DOC_COUNTS = {"big": 300, "middle": 200, "small": 10, None: 100, "unwanted": 10}


def weights(spark, weight_rows):
    return create_local_df(spark, list(weight_rows), "source string, weight double")


def compute_reference_targets(sizes, source_weights):
    """Return the targets under ``MIX_RULE`` and the sources below their cap, by iteratively redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), set(source_weights)
    while (remaining := 1.5 * sum(sizes.values()) - sum(targets.values())) > 1e-6:
        share = remaining / sum(source_weights[source] for source in uncapped)
        targets |= {
            source: min(
                targets[source] + share * source_weights[source], 2 * sizes[source]
            )
            for source in uncapped
        }
        uncapped = {
            source for source in uncapped if targets[source] < 2 * sizes[source]
        }
    return targets, uncapped


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    sources = [source for source, count in DOC_COUNTS.items() for _ in range(count)]
    return [
        (doc_id, source, "\n".join(f"{doc_id}:{n}" for n in range(doc_id % 41)))
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        create_local_df(spark, rows, DOCS_SCHEMA),
        weights(spark, SOURCE_WEIGHTS.items()),
        MIX_RULE,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted(mix.blocks().collect())


def test_sources_meet_targets_after_excess_is_redistributed(rows, usage):
    sizes = {
        source: sum(
            len(text.split()) for _, doc_source, text in rows if doc_source == source
        )
        for source in DOC_COUNTS
    }
    targets, uncapped = compute_reference_targets(sizes, SOURCE_WEIGHTS)
    assert uncapped == {"big", "middle"}
    for source, target in targets.items():
        source_usage = [row for row in usage if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_usage
        )
        assert sum(row.taken for row in source_usage) == pytest.approx(target, abs=0.5)
    assert len(usage) == len(rows) and all(
        row.taken <= 2 * row["size"] for row in usage
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, usage, blocks):
    block_word_counts = Counter(word for block in blocks for word in block.text.split())
    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == block_word_counts
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert set(block_word_counts.values()) == {1, 2}
    assert sum(
        len(block.text.split()) != MIX_RULE.block_words for block in blocks
    ) <= 2 * len(SOURCE_WEIGHTS)


def test_blocks_match_slices_of_packed_sources_at_sampled_indices(mix, rows, blocks):
    packed = {source: [] for source in DOC_COUNTS}
    for layout_row in mix.layout.orderBy("offset").collect():
        _, source, text = rows[layout_row.doc_id]
        packed[source] += text.split()
    slots = sorted(mix.slots.collect())
    expected = [
        packed[slot.source][slot.block * MIX_RULE.block_words :][: slot.words]
        for slot in slots
    ]
    assert [block.text.split() for block in blocks] == expected
    assert len({(slot.source, slot.epoch, slot.block) for slot in slots}) == len(slots)


def test_each_row_is_maximal_contiguous_span_of_its_document(mix, rows):
    spans = mix.documents(with_places=True).collect()
    for row in spans:
        assert rows[row.doc_id][2].split("\n", row.first_word)[-1].startswith(row.text)
    starts = {(row.doc_id, row.epoch, row.first_word) for row in spans}
    assert not starts & {
        (row.doc_id, row.epoch, row.first_word + len(row.text.split())) for row in spans
    }
    assert len({start[:2] for start in starts}) < len(starts) == len(spans)


def test_shards_are_full_and_source_counts_have_multinomial_variance(blocks):
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    is_big_source = np.array([block.source == "big" for block in blocks])
    counts = is_big_source[: len(blocks) // 50 * 50].reshape(-1, 50).sum(axis=1)
    share = is_big_source.mean()
    assert 0.5 < counts[:-3].var() / (50 * share * (1 - share)) < 2


def test_mix_is_independent_of_partitioning_and_limits_and_uses_no_python_udfs(
    spark, rows, blocks, nothing_fits
):
    reordered_df = create_local_df(spark, rows[::-1], DOCS_SCHEMA).repartition(5)
    recomputed_df = plan_mix(
        reordered_df, weights(spark, SOURCE_WEIGHTS.items()), MIX_RULE
    ).blocks()
    assert sorted(recomputed_df.collect()) == blocks
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", explain_plan(recomputed_df)
    )


def test_assigns_weights_and_targets_when_source_count_exceeds_row_limits(spark):
    sizes = {
        source: 1 + n * 7 % 40
        for n, source in enumerate(
            [*sorted(map(str, range(1500))), "Z", "a", "é", None]
        )
    }
    docs = create_local_df(
        spark,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
        DOCS_SCHEMA,
    )
    with settings(spark, {MAX_GROUP_ROWS: 200, MAX_BROADCAST_ROWS: 200}):
        usage = (
            plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX_RULE)
            .usage()
            .collect()
        )
    targets, _ = compute_reference_targets(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sizes)}
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


@pytest.mark.parametrize("count", [1, 2, 97, 1000])
def test_indices_are_permuted(spark, count):
    permuted = [
        row[0]
        for row in spark.range(count)
        .select(permute_index(F.col("id"), F.lit(count), F.lit(7)))
        .collect()
    ]
    assert sorted(permuted) == list(range(count))
    assert count < 1000 or abs(np.corrcoef(permuted, range(count))[0, 1]) < 0.1


def test_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, "a", None),
        (2, "blank", " "),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "z"),
        (4, "a", long_text),
    ]
    weights_df = weights(
        spark, [("a", None), ("a", 1.0), ("blank", 1.0), ("absent", 9.0)]
    )
    mix = plan_mix(
        with_conflicting_columns(create_local_df(spark, rows, DOCS_SCHEMA)),
        weights_df,
        MixConfig(volume=5, max_epochs=2),
    )
    assert {row.doc_id: row.taken for row in mix.usage().collect()} == {
        1: 0,
        2: 0,
        3: 4,
        4: 400_000,
    }
    mixed_docs = mix.documents().collect()
    assert sorted(row[:3] for row in mixed_docs) == [
        rows[2],
        rows[2],
        rows[5],
        rows[5],
    ] and conflicting_columns_preserved(mixed_docs)


def test_empty_table(spark):
    mix = plan_mix(
        create_local_df(spark, [], DOCS_SCHEMA), weights(spark, []), MIX_RULE
    )
    assert mix.usage().count() == mix.blocks().count() == mix.documents().count() == 0

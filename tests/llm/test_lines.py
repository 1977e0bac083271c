import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratioquant.llm import edits, simhash
from ratioquant.llm.arrays import mix64, argsort_hashes
from ratioquant.llm.edits import batch_within_edits, edit_distance, within_edits
from ratioquant.llm.keyjoin import Entries, block_by_shared_keys
from ratioquant.llm.linekeys import (
    SHORT_LINE_CHARS,
    compute_line_keys,
    hash_subsequences,
)
from ratioquant.llm.lines import (
    LineDedupConfig,
    _fingerprint_and_key_batch,
    dedup_lines,
    extract_lines_with_letters,
    fingerprint_lines,
    normalize_line,
)
from ratioquant.llm.simhash import build_candidate_blocks, compute_fingerprints
from ratioquant.llm.workspace import Workspace
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, get_shared_dir
from ratioquant.sources.tables import create_local_df
from tests.builders import settings
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    edit_distance_last_row,
    add_typos,
    generate_text,
    replace_random_words,
    smallest_in_group,
    with_conflicting_columns,
)


@given(st.text("ab ", max_size=30), st.text("ab ", max_size=30), st.integers(0, 20))
@hypothesis_settings(deadline=None, max_examples=300)
def test_edit_distance_matches_full_dp_table(first, second, max_edits):
    distance = edit_distance_last_row(first, second)[-1]
    assert edit_distance(first, second) == distance
    assert within_edits(first, second, max_edits) == (distance <= max_edits)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh ", "a\u0161\u4e61\U00010061\0"])
def test_batch_within_edits_is_exact_at_distance_boundary(letters):
    rng = random.Random(letters)
    pairs = [("", "")] * 60
    for length in [*range(8), 63, 64, 65, 127, 128, 129, 200, 300] * 40:
        first = "".join(rng.choices(letters, k=length))
        split_at = rng.randrange(length + 1)
        inserted = "".join(rng.choices(letters, k=rng.randrange(length + 2)))
        variants = [
            first[split_at:] + inserted,
            inserted + first[:split_at],
            first[:split_at] + inserted[:3] + first[split_at + 2 :],
            inserted,
            first,
        ]
        pairs.append((first, rng.choice(variants))[:: rng.choice([1, -1])])
    distances = np.array([edit_distance(*pair) for pair in pairs], np.int32)
    for max_edits in (
        distances,
        np.maximum(distances - 1, 0),
        distances[::-1],
        distances * 0,
    ):
        assert (
            batch_within_edits(*zip(*pairs), max_edits).tolist()
            == (distances <= max_edits).tolist()
        )


def test_near_duplicates_skip_banded_dp(monkeypatch):
    monkeypatch.delattr(edits, "_within_band")
    pairs = [
        (base := generate_text(100, n)[:400], add_typos(base, 3, n)) for n in range(100)
    ]
    assert batch_within_edits(*zip(*pairs), np.full(len(pairs), 80)).all()


def test_mixed_length_pairs_are_batched_except_longest(monkeypatch):
    bases = [generate_text(length, length)[:length] for length in range(20, 1500, 25)]
    pairs = [
        (base, add_typos(base[len(base) // 9 :], len(base) // 10, base))
        for base in bases
    ]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    fallback_calls = []
    monkeypatch.setattr(
        edits,
        "within_edits",
        lambda *args: fallback_calls.append(args) or within_edits(*args),
    )
    assert not batch_within_edits(*zip(*pairs), distances - 1).any()
    assert len(fallback_calls) <= len(pairs) / 5
    assert batch_within_edits(*zip(*pairs), distances).all()


def test_duplicates_within_batch_are_fingerprinted_and_keyed_once():
    def count_keys(num_copies):
        batch = pa.record_batch(
            {"doc_id": range(num_copies), "text": [generate_text(20, 1)] * num_copies}
        )
        return sum(
            len(output.keys)
            for output in _fingerprint_and_key_batch(batch, LineDedupConfig())
            if isinstance(output, Entries)
        )

    assert count_keys(50) == count_keys(1) > 0


def test_keeps_first_occurrence_regardless_of_read_order(spark):
    rows = [
        (9, "Often\nOften"),
        (-4, "Own\nOther words\noften\nOFTEN"),
        (2, "Else\nOften"),
    ]
    docs = (
        create_docs_df(spark, rows)
        .coalesce(1)
        .union(create_docs_df(spark, [(0, "Often\nElse")]))
    )
    removed = {row.doc_id: row.removed_lines for row in dedup_lines(docs).collect()}
    assert removed == {-4: [3], 0: [0], 2: [0, 1], 9: [0, 1]}


def test_line_keys_are_independent_of_other_lines_in_batch():
    texts = [
        generate_text(length, length)[:length]
        for length in [*range(1, 200, 3), 700, 900, 3000, 100_000, 41]
    ]
    line_indices, keys = compute_line_keys(extract_lines_with_letters(texts)[2], 80)
    for index, text in enumerate(texts):
        assert sorted(keys[line_indices == index]) == sorted(
            compute_line_keys(extract_lines_with_letters([text])[2], 80)[1]
        )


@pytest.mark.parametrize("shift", [0, 48, 60])
def test_argsort_hashes_handles_hashes_differing_only_in_low_bits(shift):
    hashes = mix64(np.arange(3000)) >> shift
    order = argsort_hashes(hashes)
    assert (
        sorted(order) == list(range(3000)) and (hashes[order] == np.sort(hashes)).all()
    )


def is_similar(first, second, percent=80):
    return 100 * edit_distance(first, second) <= (100 - percent) * max(
        len(first), len(second)
    )


def test_similarity_expression_matches_reference(spark):
    rng = random.Random(1)
    long_text = generate_text(500, "long")
    pairs = [
        tuple(
            "".join(rng.choices("aé😀", [9, 1, 1], k=rng.randrange(15))) for _ in "ab"
        )
        for _ in range(400)
    ]
    pairs += [
        (long_text, add_typos(long_text, typos, typos))
        for typos in (3, 100, len(long_text) // 5, len(long_text) // 5 + 9)
    ]
    similar = LineDedupConfig().similar(F.col("first"), F.col("second"))
    result = (
        create_local_df(spark, pairs, "first string, second string")
        .withColumn("similar", similar)
        .collect()
    )
    assert [row.similar for row in result] == [is_similar(*pair) for pair in pairs]
    assert [row.similar for row in result[-4:]] == [True, True, True, False]


def test_fingerprint_bits_are_majority_vote_of_distinct_features():
    feature_arrays = [
        mix64(np.arange(count) % 700).astype(np.uint32)
        for count in (1, 2, 255, 256, 1500)
    ]
    expected = []
    for features in feature_arrays:
        votes = mix64(np.unique(features).astype(np.uint64) << 32).tolist()
        expected.append(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(vote >> bit & 1 for vote in votes) > len(votes)
            )
        )
    assert (
        compute_fingerprints(
            np.concatenate(feature_arrays), np.array(list(map(len, feature_arrays)))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("compared_directly", [1, 8, 256])
def test_recursive_bucket_splitting_preserves_all_close_pairs(
    monkeypatch, compared_directly
):
    monkeypatch.setattr(simhash, "_COMPARED_DIRECTLY", compared_directly)
    monkeypatch.setattr(simhash, "_COMPARED_AT_ONCE", 100)
    rng = np.random.default_rng(4)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (3, 1200), dtype=np.uint64)
    fingerprints = np.unique(
        mix64(np.arange(1200) % 100) ^ np.bitwise_xor.reduce(bit_flips)
    )
    roots = simhash._cluster_bucket(fingerprints, 0, 5)
    first, second = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 5
    )
    assert (roots[first] == roots[second]).all() and np.bincount(roots).max() < len(
        fingerprints
    ) / 10


@pytest.mark.parametrize("limits", [{}, {MAX_GROUP_ROWS: 4}])
def test_close_fingerprints_share_block_despite_bucket_skew(spark, limits):
    rng = random.Random(3)
    # These all agree on one block of bits, and each has a near-duplicate that differs in all the other blocks.
    colliding = [rng.getrandbits(63) & ~0x1111111111111111 for _ in range(400)]
    near_duplicates = [
        value ^ sum(1 << 4 * rng.randrange(15) + block for block in (1, 2, 3))
        for value in colliding
    ]
    cluster = [
        colliding[0] ^ 1 << first ^ 1 << second
        for first, second in itertools.combinations(range(0, 60, 3), 2)
    ]
    fingerprints = sorted({*colliding, *near_duplicates, *cluster})
    with settings(spark, limits):
        result = build_candidate_blocks(
            create_local_df(
                spark, [(value,) for value in fingerprints], "simhash bigint"
            ),
            3,
        ).collect()
    blocks = {value: set() for value in fingerprints}
    for block, value in result:
        blocks[value].add(block)
    assert all(
        blocks[a] & blocks[b]
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    )
    assert not any(blocks[a] & blocks[b] for a, b in itertools.pairwise(colliding))


@pytest.mark.parametrize("limits", [{}, {MAX_GROUP_ROWS: 6, MAX_BROADCAST_ROWS: 5}])
def test_dedup_lines_matches_brute_force(spark, limits):
    rng = random.Random(5)
    bases = [generate_text(60, n) for n in range(3)]
    pool = [replace_random_words(base, n % 4, n) for base in bases for n in range(25)]
    pool += [
        " ".join(reversed(bases[0].split())),
        bases[1].upper() + "!",
        *(generate_text(8, n + 9) for n in range(20)),
    ]
    texts = [rng.choices(pool, k=6) for _ in range(30)]
    docs = documents(spark, map("\n".join, texts))
    config = LineDedupConfig(percent=96)

    fingerprints = {
        (row.doc_id, row.line): row.simhash % 2**64
        for row in fingerprint_lines(docs).collect()
    }
    normalized = {
        (doc, line): normalize_line(texts[doc][line]) for doc, line in fingerprints
    }
    pairs = list(itertools.combinations(fingerprints, 2))
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 25 * edit_distance(normalized[a], normalized[b])
        <= max(len(normalized[a]), len(normalized[b]))
    ]
    representatives = set(smallest_in_group(fingerprints, similar_pairs).values())
    simhash_pairs = {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= config.max_bits
    }
    assert (
        simhash_pairs - set(similar_pairs)
        and set(similar_pairs) - simhash_pairs
        and len(representatives) < len(set(normalized.values())) - 10
    )

    with settings(spark, limits):
        result = sorted(dedup_lines(docs, config).collect())
    for row, lines in zip(result, texts, strict=True):
        assert row.removed_lines == [
            line for line in range(6) if (row.doc_id, line) not in representatives
        ]
        assert row.text == "\n".join(
            text
            for line, text in enumerate(lines)
            if (row.doc_id, line) in representatives
        )


def test_near_duplicate_recall_across_line_lengths_and_fingerprint_distances(spark):
    cases = {
        (num_words, changes): [
            (
                base := generate_text(num_words, (num_words, changes, n)),
                replace_random_words(base, changes, n),
            )
            for n in range(100)
        ]
        for num_words, changes in [
            (6, 1),
            (12, 1),
            (12, 2),
            (30, 4),
            (60, 3),
            (100, 16),
        ]
    }
    cases["one word"] = [
        (word := generate_text(1, n) + "abc", word + "s") for n in range(100)
    ]
    for (length, typos), typo_kinds in itertools.product(
        [(14, 1), (15, 1), (100, 5), (100, 10), (700, 20)], (1, 3)
    ):
        bases = [
            generate_text(length, (length, typos, typo_kinds, n))[:length]
            for n in range(200)
        ]
        cases[length, typos, typo_kinds] = [
            (base, add_typos(base, typos, base, kinds=typo_kinds)) for base in bases
        ]
    ideographs = "".join(map(chr, range(0x4E00, 0x5800)))
    cjk_texts = [
        generate_text(30, n, ideographs).replace(" ", "")[:60] for n in range(200)
    ]
    cases["no spaces"] = [
        (base, add_typos(base, 1, base, ideographs)) for base in cjk_texts
    ]
    cases = {
        case: [pair for pair in pairs if is_similar(*pair)]
        for case, pairs in cases.items()
    }
    pairs = list(itertools.chain(*cases.values()))
    result = dedup_lines(documents(spark, map("\n".join, pairs))).collect()
    detected = {pairs[row.doc_id] for row in result if 1 in row.removed_lines}
    recall = {
        case: np.mean([pair in detected for pair in case_pairs])
        for case, case_pairs in cases.items()
    }
    assert min(recall.values()) >= 0.9 and recall["one word"] == 1, recall


@pytest.mark.parametrize("percent", [65, 80, 90])
def test_similar_short_lines_always_share_subsequence_key(percent):
    rng = random.Random(percent)
    lines = sorted(
        {"".join(rng.choices("ab", k=n % SHORT_LINE_CHARS + 1)) for n in range(250)}
    )
    keys = [set() for _ in lines]
    for line_indices, hashes in hash_subsequences(
        extract_lines_with_letters(lines)[2], percent
    ):
        for index, key in zip(line_indices.tolist(), hashes.tolist()):
            keys[index].add(key)
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if is_similar(lines[a], lines[b], percent)
    ]
    assert similar_pairs and all(keys[a] & keys[b] for a, b in similar_pairs)


@pytest.mark.parametrize("limits", [{}, {MAX_GROUP_ROWS: 2}])
def test_shared_key_gives_shared_block_across_batches_and_for_hot_keys(spark, limits):
    def generate_entries(batch):
        yield Entries(
            mix64(batch["key"].to_numpy()),
            batch["simhash"].to_numpy(),
            np.full(len(batch), 9),
        )

    rows = [(key, 100 * key + member) for key in range(60) for member in range(key % 9)]
    keyed_df = create_local_df(
        spark, rows * 2, "key bigint, simhash bigint"
    ).repartition(5)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 11, **limits}
    ):
        result = block_by_shared_keys(
            keyed_df, generate_entries, 50_000_000, LineDedupConfig().plausible
        ).collect()
    blocks = {
        value: {block for block, member in result if member == value}
        for _, value in rows
    }
    for (key_a, a), (key_b, b) in itertools.combinations(rows, 2):
        assert bool(blocks[a] & blocks[b]) == (key_a == key_b)


def test_hot_key_forms_one_block_without_partition_skew(spark):
    def generate_entries(batch):
        yield Entries(
            mix64(np.zeros(len(batch))), batch["id"].to_numpy(), np.full(len(batch), 9)
        )

    df = spark.range(0, 4000, 1, 4).union(spark.range(4000, 4001, 1, 1))
    result_df = block_by_shared_keys(
        df, generate_entries, 4001, LineDedupConfig().plausible
    ).withColumn("task", F.spark_partition_id())
    blocks, members, partition_ids = zip(*result_df.collect())
    assert (
        len(set(blocks)) == 1
        and set(members) == set(range(4001))
        and np.bincount(partition_ids).max() < 1010
    )


def test_extra_rows_are_emitted_in_same_pass_as_keys(spark):
    def generate_entries(batch):
        yield batch
        yield Entries(
            mix64(batch["id"].to_numpy() // 2),
            batch["id"].to_numpy(),
            np.full(len(batch), 9),
        )

    extra_schema = pa.schema({"id": pa.int64()})
    result = block_by_shared_keys(
        spark.range(0, 20, 1, 3),
        generate_entries,
        20,
        LineDedupConfig().plausible,
        extra_schema,
    ).collect()
    assert sorted(row.id for row in result if row.block is None) == list(range(20))
    assert sorted(row.simhash for row in result if row.block is not None) == list(
        range(20)
    )


def test_equal_fingerprints_share_block_within_and_across_partitions(spark):
    unique, same_partition, cross_partition = (
        mix64(np.arange(3)).view(np.int64).tolist()
    )
    partitions = [[unique, cross_partition, *[same_partition] * 500], [cross_partition]]
    first_df, second_df = (
        create_local_df(spark, list(zip(partition)), "simhash bigint").coalesce(1)
        for partition in partitions
    )
    assert set(build_candidate_blocks(first_df.union(second_df), 6).collect()) == {
        (same_partition, same_partition),
        (cross_partition, cross_partition),
    }


def test_processing_in_waves_preserves_matches_and_cleans_up_temp_tables(
    spark, monkeypatch
):
    texts = [
        replace_random_words(generate_text(60, base), n % 5, n)
        for base in range(4)
        for n in range(10)
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if is_similar(normalize_line(texts[a]), normalize_line(texts[b]), 96)
    ]
    representatives = set(smallest_in_group(range(len(texts)), similar_pairs).values())
    wave_counts = []
    original_in_waves = Workspace.in_waves

    def spy_in_waves(workspace, rows, key, waves, compute):
        wave_counts.append(waves)
        return original_in_waves(workspace, rows, key, min(waves, 2), compute)

    monkeypatch.setattr("ratioquant.llm.lines._LEAST_WAVE_BYTES", 1)
    monkeypatch.setattr(Workspace, "in_waves", spy_in_waves)
    shared_dir = Path(get_shared_dir(spark))
    tables_before = set(shared_dir.rglob("*.parquet"))
    result = dedup_lines(documents(spark, texts), LineDedupConfig(percent=96))
    assert set(shared_dir.rglob("*.parquet")) <= tables_before
    assert {
        row.doc_id for row in result.collect() if row.text
    } == representatives and 4 < len(representatives) < len(set(texts))
    assert len(wave_counts) == 4 and min(wave_counts) > 1


def test_edge_case_rows(spark):
    long_text = generate_text(100_000, "long")
    halves = (generate_text(2000, "one"), generate_text(2000, "other"))
    swapped_texts = " ".join(halves), " ".join(reversed(halves))
    rows = [
        *[(1, None), (2, ""), (None, "Page 1 of 9")],
        *[
            (3, "Page 1 of 9\r\n\n---\n42\nTail\n"),
            (4, "page 7, of 8.\n\n---\n42\nNew\nnew"),
            (5, "TAIL"),
            (5, "TAIL"),
        ],
        *[
            (6, long_text),
            (7, f"Own\n{replace_random_words(long_text, 20, 1)}"),
            (8, swapped_texts[0]),
            (9, swapped_texts[1]),
        ],
    ]
    result = (
        dedup_lines(with_conflicting_columns(create_docs_df(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.n_lines, row.removed_lines) for row in result
    ] == [
        (None, "Page 1 of 9", 1, []),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, rows[3][1], 6, []),
        (4, "\n---\n42\nNew", 6, [0, 5]),
        (5, "", 1, [0]),
        (6, long_text, 1, []),
        (7, "Own", 2, [1]),
        (8, swapped_texts[0], 1, []),
        (9, swapped_texts[1], 1, []),
    ]
    assert conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0

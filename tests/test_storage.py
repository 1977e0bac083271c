"""Tests for versioned commits, keyed tables and output files partitioned by sample."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratioquant.schema import FRAGMENT, PEPTIDE, InputError
from ratioquant.session import CHECKPOINT_DIR, create_scratch_dir, get_shared_dir
from ratioquant.sources.merged import read_merged, write_merged
from ratioquant.sources.sample_files import (
    FILE_FORMATS,
    read_by_sample,
    write_prepartitioned,
)
from ratioquant.sources.store import KeyedTable, Store
from ratioquant.sources.tables import create_local_df
from tests.builders import INF, NAN, START_TIME, column, read_csv_records, table
from tests.comparison import assert_same_rows

# Synthetic edge cases for CSV escaping and partition directory names.
TEXTS = [
    "a,b",
    '"',
    'say ""hi""',
    " pad ",
    " ",
    "\t",
    "a\nb",
    "a\r\nb",
    "end\r",
    "\\",
    '\\"',
    "#",
    "None",
    "NA",
    "µ😀",
]
SAMPLES = ["007", "7", "a/b=c%20", " x ", "µ", "_hidden", ".", "", "2024-01-01"]


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been stored"):
        store.latest()
    with store.commit() as committed_dir:
        spark.range(2).write.parquet(f"{committed_dir}/numbers")
    with pytest.raises(KeyboardInterrupt), store.commit() as aborted_dir:
        spark.range(5).write.parquet(f"{aborted_dir}/numbers")
        raise KeyboardInterrupt
    assert (
        store.latest()
        == committed_dir
        == f"{tmp_path}/{(tmp_path / '_latest').read_text()}"
    )
    assert column(store.appended("numbers"), "id") == [0, 1]


def test_commit_is_visible_when_latest_pointer_is_stale(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(3):
        with store.commit() as version_dir:
            pass
    (tmp_path / "_latest").write_text("")
    assert (store.count(), store.latest()) == (3, version_dir)


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        Store(spark, str(tmp_path)), "letters", ["key"], snapshot_every=3
    )
    change_batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({"b": 3, None: 3}, ["a"]),
        ({"c": 4}, []),
        ({}, [None]),
    ]
    expected = {}
    for upserts, deletes in change_batches:
        with keyed_table.store.commit() as version_dir:
            upserts_df = create_local_df(
                spark, list(upserts.items()), "key string, value int"
            )
            keyed_table.merge(
                version_dir,
                upserts_df,
                create_local_df(spark, [(key,) for key in deletes], "key string"),
            )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert sorted(
            keyed_table.read().collect(), key=lambda row: row.key or ""
        ) == sorted(expected.items(), key=lambda item: item[0] or "")
    assert not any(
        keyed_table.store.folders()[0] in path
        for path in keyed_table.read().inputFiles()
    )


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir
    assert second_dir.startswith(
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    rows = [{"protein_description": text, "match_type": text} for text in TEXTS]
    rows += [{"sample": sample} for sample in SAMPLES]
    rows += [{"ratio": ratio} for ratio in (0.1 + 0.2, 5e-324, NAN, INF, -INF, None)]
    rows += [
        {"loaded_at": START_TIME + timedelta(microseconds=1), "protein_entry": None}
    ]
    hits_df = table(spark, "peptide_hits", rows).withColumn(
        "lab.note", F.col("match_type")
    )
    write_prepartitioned(hits_df, f"{tmp_path}/hits", ["source_row"], file_format)
    assert_same_rows(
        read_by_sample(spark, f"{tmp_path}/hits", file_format), hits_df, tolerance=0
    )


def test_merged_files_have_row_index_and_export_headers(
    spark, tmp_path, any_group_size
):
    pairs_df = table(
        spark,
        "merged_pairs",
        [{"source_row": 100 - index, "pair_ratio": index} for index in range(30)],
    )
    write_merged(pairs_df, str(tmp_path), FRAGMENT)
    records = read_csv_records(tmp_path / "kind=fragment" / "sample=S1")
    assert [(int(row["row_index"]), float(row["L/H Ratios"])) for row in records] == [
        (n, 29 - n) for n in range(30)
    ]
    assert next(iter(records[0])) == "row_index"
    assert {"protein.Entry", "product.inten_x", "product.inten_y"} <= records[0].keys()
    assert set(
        read_merged(spark, str(tmp_path), FRAGMENT).select("kind", "sample").collect()
    ) == {(FRAGMENT, "S1")}


def test_large_sample_is_written_by_multiple_tasks(spark, tmp_path, nothing_fits):
    write_merged(table(spark, "merged_peptides", [{}] * 40), str(tmp_path), PEPTIDE)
    assert len(list(Path(tmp_path, "kind=peptide", "sample=S1").glob("*.csv"))) > 1

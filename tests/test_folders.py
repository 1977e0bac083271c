"""Tests for listing, reading and writing folders of files. All file contents are synthetic."""

import csv
import io
import os
import random
import re
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratioquant.functions.csv_text import Dialect
from ratioquant.plans import ingest
from ratioquant.plans.ingest import ExportFolder
from ratioquant.queries.inputs import EXPORT_NAMING
from ratioquant.schema import FRAGMENT, EXPORT_KINDS, PEPTIDE, REQUIRED_COLUMNS
from ratioquant.sources import exports
from ratioquant.sources.files import read_folder, split_records
from ratioquant.sources.folders import Folder
from ratioquant.sources.merged import FLAT_LAYOUT, FLAT_NAMING, FLAT_SUFFIXES
from ratioquant.sources.sample_files import write_prepartitioned
from ratioquant.sources.store import KeyedTable
from ratioquant.streaming.arrivals import ExportIngest
from tests.builders import (
    column,
    make_export_name,
    make_export_csv,
    make_file_rows,
    index_by_key,
    settings,
    table,
)
from tests.comparison import shuffled_columns

MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"


def read_visible_files(folder: Path) -> dict[str, str]:
    """Recursively read a folder's files, skipping hidden relative paths (those starting with ``.`` or ``_``)."""
    paths = {
        str(path.relative_to(folder)): path
        for path in folder.rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_text() for name, path in paths.items() if name[0] not in "._"
    }


def test_read_folder_includes_empty_files_and_skips_subfolders(spark, tmp_path):
    contents = {
        "a b+c%20µ.csv": b"text",
        "empty +%20.csv": b"",
        "_1:[2]*.csv": b"odd\nname",
        ".gz": b"plain",
    }
    folder = tmp_path / "lab %41 µ"
    for subfolder in ("old.csv", "sample=S1"):
        (folder / subfolder).mkdir(parents=True)
        (folder / subfolder / "below.csv").write_text("text")
        # These symlink cycles would make a recursive listing hang.
        for link in "ab":
            (folder / subfolder / link).symlink_to(folder)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    actual = index_by_key(read_folder(spark, str(folder)), "file_path")
    assert {name: bytes(row.file_bytes) for name, row in actual.items()} == contents
    assert all(
        row.size_bytes == len(contents[name]) and row.modified_at
        for name, row in actual.items()
    )
    assert column(
        read_folder(spark, str(folder), endings=[".gz", "µ.csv"]), "file_path"
    ) == [".gz", "a b+c%20µ.csv"]


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect("UTF-8", quoted_line_breaks=True)]
)
@pytest.mark.parametrize("piece_bytes", [1, 7, 120])
def test_splitting_large_file_preserves_record_numbers(
    spark, tmp_path, monkeypatch, dialect, piece_bytes
):
    rng, buffer = random.Random(4), io.StringIO()
    values = [
        "plain",
        "µ",
        'a,"b"',
        "",
        *(["one\ntwo", '",\r\n\n"', "\n"] * dialect.quoted_line_breaks),
    ]
    records = [[str(number), *rng.choices(values, k=2)] for number in range(1, 151)]
    records[70][1] = values[-1].join(["long"] * 100)
    buffer.write("﻿" * dialect.quoted_line_breaks)
    for record in [[f"number{values[-1]}", "first µ", "second"], *records]:
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        ).writerow(record)
    (tmp_path / "large.csv").write_bytes(
        buffer.getvalue().rstrip().encode(dialect.charset)
    )
    (tmp_path / "small.csv").write_text("header\nonly\n")

    monkeypatch.setattr("ratioquant.sources.files._PIECE_BYTES", piece_bytes)
    files_df = read_folder(spark, str(tmp_path), dialect)
    actual = (
        split_records(files_df, dialect)
        .select("file_path", "record_no", "fields")
        .collect()
    )
    assert (
        files_df.agg(F.max(F.length("file_bytes"))).first()[0]
        < len(buffer.getvalue()) / 2
    )
    assert sorted(actual) == [
        *(("large.csv", int(record[0]), record) for record in records),
        ("small.csv", 1, ["only"]),
    ]


def test_large_exports_are_parsed_in_parallel_without_shuffling_contents(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"ratio": number, "intensity": number, "lab.note": f'"{number}", µ'}
        for number in range(1, 2001)
    ]
    for kind in EXPORT_KINDS:
        text = make_export_csv(kind, rows, ["lab.note", *REQUIRED_COLUMNS[kind]])
        (tmp_path / make_export_name("S1", 1, kind)).write_bytes(text.encode("latin-1"))
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    with settings(spark, {MAX_PARTITION_BYTES: 5000}):
        parsed_df = ExportFolder(
            read_folder(spark, str(tmp_path)), EXPORT_NAMING
        ).parse()
    records = parsed_df.withColumn("task", F.spark_partition_id()).collect()
    shuffled_cols = {
        name for df in (*checkpointed_dfs, parsed_df) for name in shuffled_columns(df)
    }
    checkpointed_cols = {name for df in checkpointed_dfs for name in df.columns}
    assert shuffled_cols | checkpointed_cols == {
        "file_path",
        "modified_at",
        "size_bytes",
        "start",
        "end",
        "header",
        "records_before",
    }
    assert (
        not shuffled_columns(parsed_df)
        and len({(row.kind, row.task) for row in records}) > 8
    )
    numbered_values = sorted(
        (row.record_no, row.ratio or row.intensity) for row in records
    )
    assert numbered_values[::2] == [(number, number) for number in range(1, 2001)]
    assert all(
        row.extras == {"lab.note": f'"{row.record_no}", µ'}
        for row in records
        if row.kind == PEPTIDE
    )


def test_only_large_file_in_archive_is_repartitioned(spark):
    sizes = {"standard": 40_000, **dict.fromkeys(map(str, range(30)), 3)}
    contents = {
        name + FLAT_SUFFIXES[FRAGMENT]: "protein.Entry,L/H Ratios\n" + "P,1\n" * n
        for name, n in sizes.items()
    }
    with settings(spark, {MAX_PARTITION_BYTES: 1000}):
        archive_df = table(spark, "merged_files", make_file_rows(contents)).coalesce(1)
        parsed_df = ExportFolder(archive_df, FLAT_NAMING, layout=FLAT_LAYOUT).parse()
    by_sample = parsed_df.withColumn("task", F.spark_partition_id()).groupBy("sample")
    actual = index_by_key(
        by_sample.agg(
            F.collect_set("task"), F.count_distinct("record_no"), F.max("record_no")
        ),
        "sample",
    )
    assert all(actual[name][2:] == (size, size) for name, size in sizes.items())
    assert len(actual.pop("standard")[1]) > 3 and {
        task for row in actual.values() for task in row[1]
    } == {0}


def test_quarantine_and_ingest_do_not_shuffle_small_files(spark, tmp_path, monkeypatch):
    name = make_export_name("S1", 1, PEPTIDE)
    original_parse = exports.parse_records
    parsed_dfs = []
    text = make_export_csv(PEPTIDE, [{}, {"ratio": "junk"}])
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / name).write_text(text)
    monkeypatch.setattr(
        exports,
        "parse_records",
        lambda *args: parsed_dfs.append(original_parse(*args)) or parsed_dfs[-1],
    )
    archive_df = table(spark, "export_files", make_file_rows({name: text}))
    assert (
        ingest.quarantine_records(
            archive_df, str(tmp_path / "bad"), EXPORT_NAMING
        ).count()
        == 1
    )
    ExportIngest(spark, str(tmp_path / "loaded"), EXPORT_NAMING).watch(
        str(tmp_path / "inbox")
    ).awaitTermination()
    assert list(map(shuffled_columns, parsed_dfs)) == [set(), set()]


def test_ingest_skips_subfolders_and_loads_failed_batch_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    job = ExportIngest(spark, str(tmp_path / "loaded"), EXPORT_NAMING)
    (inbox / "old").mkdir(parents=True)
    for link in "ab":
        (inbox / "old" / link).symlink_to(inbox)
    names = [make_export_name("S1", injection, PEPTIDE) for injection in (3, 2, 1)]
    for mtime, name in enumerate([*names, ".still-being-copied"]):
        (inbox / name).write_text(make_export_csv(PEPTIDE, [{}]))
        os.utime(inbox / name, (mtime, mtime))
    original_merge = KeyedTable.merge

    def fail_in_second_batch(table, *args):
        original_merge(table, *args)
        if table.store.count():
            raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(KeyedTable, "merge", fail_in_second_batch)
        job.load_new(str(inbox), files_per_batch=2)
    assert column(job.table("ledger"), "file_path") == sorted(names[:2])
    assert [job.load_new(str(inbox)) for _ in range(2)] == [1, 0]
    assert column(job.table(PEPTIDE), "file_path") == sorted(names)


def test_rejects_file_modified_after_listing(spark, tmp_path):
    (tmp_path / "growing.csv").write_text("header\n1\n")
    files_df = read_folder(spark, str(tmp_path))
    (tmp_path / "growing.csv").write_text("header\n1\n2\n")
    with pytest.raises(Exception, match="growing.csv has changed"):
        split_records(files_df, Dialect()).collect()


def test_file_writes_are_atomic_and_idempotent_on_retry(spark, tmp_path):
    folder = Folder.at(spark, str(tmp_path))
    id_col = F.col("id")
    lines_df = spark.range(0, 30, 1, 1).select(
        F.floor(id_col / 10).cast("string").alias("key"), id_col
    )
    failing_col = F.when(id_col < 16, id_col.cast("string")).otherwise(
        F.raise_error("lost")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        with pytest.raises(Exception, match="lost"):
            folder.write(lines_df.select("key", failing_col.alias("text")))
        assert not (tmp_path / "1").exists()
        for _ in range(2):
            written_df = folder.write(
                lines_df.select("key", id_col.cast("string").alias("text")), "#"
            )
    expected = {
        str(key): "#" + "".join(map(str, range(10 * key, 10 * key + 10)))
        for key in range(3)
    }
    assert read_visible_files(tmp_path) == expected
    assert dict(written_df.collect()) == {
        name: len(text) for name, text in expected.items()
    }


def test_worker_crash_during_write_leaves_no_temp_files(spark, tmp_path):
    class CrashingFolder(Folder):
        def _put(self, name, staging_path, header, contents):
            return Folder._put(self, name, staging_path, header, map(os._exit, [1]))

    (tmp_path / "report").write_text("earlier")
    folder = Folder.at(spark, str(tmp_path))
    lines_df = spark.range(0, 1, 1, 1).select(
        F.lit("report").alias("key"), F.lit("later").alias("text")
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        CrashingFolder(folder.storage, folder.path).write(lines_df, "#")
    assert (
        os.listdir(tmp_path) == ["report"]
        and (tmp_path / "report").read_text() == "earlier"
    )


def test_driver_py4j_calls_do_not_grow_with_sample_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = Counter()
    original_send = client.send_command
    # This only affects the driver; tasks run in separate worker processes.
    monkeypatch.delattr(Folder, "_put")

    def count_write_calls(num_samples: int) -> int:
        headers_df = spark.range(num_samples).select(
            F.col("id").cast("string").alias("sample"), F.array(F.lit("note"))
        )
        headers_df = headers_df.toDF("sample", "extra_headers")
        extras = F.create_map(F.lit("note"), "sample")
        call_counts.clear()
        df = headers_df.withColumns(
            {"ratio": F.lit(1.0), "extras": extras, "file_line": F.lit(1)}
        )
        write_prepartitioned(
            df, f"{tmp_path}/{num_samples}", [], extra_headers=headers_df
        )
        return call_counts["c"]

    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: call_counts.update(command[0])
        or original_send(command, **kwargs),
    )
    count_write_calls(1)
    assert 0 < count_write_calls(200) <= count_write_calls(2)
    written_files = read_visible_files(tmp_path / "200")
    assert all(
        re.fullmatch(r"sample=\d+/part-\d+\.csv", name) for name in written_files
    )
    assert sorted(written_files.values()) == sorted(
        f"precursor.pairLtoHRatio,note\n1.0,{sample}\n" for sample in range(200)
    )


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path``, which only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./lab", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/lab"


def test_empty_export_is_reported_and_keeps_replicate_number_on_any_filesystem(
    spark, tmp_path, mounted
):
    assert read_folder(spark, mounted).isEmpty()
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / make_export_name("S2", 1, PEPTIDE)).touch()
    for injection, text in enumerate(["", make_export_csv(PEPTIDE, [{}])], start=1):
        (tmp_path / make_export_name("S 1+%20µ", injection, PEPTIDE)).write_text(text)
    for location in (str(tmp_path), mounted):
        manifest = ExportFolder(read_folder(spark, location), EXPORT_NAMING).manifest
        actual = sorted(manifest.select("sample", "replicate", "status").collect())
        assert actual == [("S 1+%20µ", 1, exports.EMPTY), ("S 1+%20µ", 2, exports.OK)]

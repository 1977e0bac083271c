"""Tests for reading export files. The malformed files and records are synthetic."""

import pytest

from ratioquant import ExportNaming
from ratioquant.plans import ingest
from ratioquant.plans.ingest import ExportFolder
from ratioquant.schema import FRAGMENT, PEPTIDE, REQUIRED_COLUMNS, InputError
from ratioquant.sources import exports
from ratioquant.sources.store import Store
from tests.builders import (
    column,
    make_export_name,
    make_export_csv,
    make_file_rows,
    index_by_key,
    settings,
    table,
)

NAMING = ExportNaming(prefix="EXP_")
HEADER = make_export_csv(PEPTIDE, []).strip()


def files(spark, file_contents):
    return table(spark, "export_files", make_file_rows(file_contents))


def make_single_sample_folder(spark, *peptide_csvs: str) -> ExportFolder:
    file_contents = {
        make_export_name("S1", injection, PEPTIDE): content
        for injection, content in enumerate(peptide_csvs, start=1)
    }
    return ExportFolder(
        files(
            spark,
            {
                **file_contents,
                make_export_name("S1", 1, FRAGMENT): make_export_csv(FRAGMENT, []),
            },
        ),
        NAMING,
    )


def test_replicates_are_numbered_by_file_name_per_kind(spark, any_group_size):
    expected = {
        make_export_name("STD", 3 * replicate, kind): replicate
        for replicate in range(12, 0, -1)
        for kind in (PEPTIDE, FRAGMENT)
    }
    numbered_df = exports.assign_replicate_numbers(
        exports.find_exports(files(spark, dict.fromkeys(expected, "")), NAMING)
    )
    assert dict(numbered_df.select("file_path", "replicate").collect()) == expected


def test_file_names_and_samples_require_exact_match(spark):
    valid_names = [
        make_export_name("S1", 10, PEPTIDE),
        make_export_name("S1", 9, PEPTIDE),
        make_export_name("S10", 4, PEPTIDE),
    ]
    invalid_names = [
        f"old/{valid_names[0]}",
        f"Copy of {valid_names[0]}",
        f"{valid_names[0]}.bak",
        f"{valid_names[0]}\n",
        make_export_name("", 1, PEPTIDE),
    ]
    exports_df = exports.find_exports(
        files(spark, dict.fromkeys([*valid_names, *invalid_names, "notes.csv"], "")),
        NAMING,
    )
    numbered_df = exports.assign_replicate_numbers(exports_df).select(
        "sample", "injection", "replicate"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        ("S1", "009", 1),
        ("S1", "010", 2),
        ("S10", "004", 1),
    ]


def test_prefix_and_suffixes_are_matched_literally(spark):
    naming = ExportNaming(
        "run (a)+", r"(.+).", peptide_suffix=".csv", fragment_suffix=".ions.csv"
    )
    file_names = ["run (a)+X1.csv", "run (a)+X2.ions.csv", "run aX1.csv"]
    exports_df = exports.find_exports(
        files(spark, dict.fromkeys(file_names, "")), naming
    ).select("sample", "kind")
    assert sorted(map(tuple, exports_df.collect())) == [("X", FRAGMENT), ("X", PEPTIDE)]


def test_each_file_is_parsed_with_its_own_header(spark):
    row = {
        "protein_description": ' Kinase, µ "long" ',
        "ratio": 1.25,
        "peptide_mhp": "1204.610",
    }
    reordered_columns = ["peptide_mhp", *reversed(REQUIRED_COLUMNS[PEPTIDE])]
    project = make_single_sample_folder(
        spark,
        make_export_csv(PEPTIDE, [row]),
        "",
        make_export_csv(PEPTIDE, [row], reordered_columns),
    )
    records = index_by_key(project.sound_records(PEPTIDE), "replicate")
    assert {replicate: record.peptide_mhp for replicate, record in records.items()} == {
        1: None,
        3: "1204.610",
    }
    assert {
        (record.protein_description, record.ratio) for record in records.values()
    } == {(' Kinase, µ "long" ', 1.25)}


def test_bad_records_are_quarantined_with_record_number(spark):
    reason_by_line = {
        'P,A,"",None, -1.5e0 ,"NA"': None,
        "P,A,D,Regular,1": "field_count",
        "P,A,D,Regular,1,2,": "field_count",
        'P,A,D,Regular,1,"2': "field_count",
        'P,A,"D"",Regular,1,2': "field_count",
        " ": "field_count",
        'P,A,D,Regular,1,"12,5"': "bad_number",
        "P,A,D,Regular,#DIV/0!,2": "bad_number",
        "P,A,D,Regular,1,inf": "bad_number",
        "P,A,D,Regular,1,2d": "bad_number",
        'P,A,5" gap\x85,Regular,+.5,7.': None,
    }
    project = make_single_sample_folder(
        spark, HEADER + "\r\n\r\n" + "\n\n".join(reason_by_line)
    )
    bad_records = index_by_key(project.problems()["bad_records"], "record_no")
    expected = {
        record_no: (reason, line)
        for record_no, (line, reason) in enumerate(reason_by_line.items(), start=1)
        if reason
    }
    assert {
        record_no: (record.reason, record.raw_text)
        for record_no, record in bad_records.items()
    } == expected
    valid_df = project.sound_records(PEPTIDE).select(
        "record_no", *REQUIRED_COLUMNS[PEPTIDE][2:]
    )
    assert sorted(map(tuple, valid_df.collect())) == [
        (1, None, "None", -1.5, None),
        (11, '5" gap\x85', "Regular", 0.5, 7),
    ]


def test_large_files_and_long_fields_are_not_truncated(spark):
    long_text = 'a "b", ' * 15_000
    rows = [{"ratio": record_no} for record_no in range(1, 12_001)] + [
        {"ratio": 12_001, "protein_description": long_text}
    ]
    records_df = make_single_sample_folder(
        spark, make_export_csv(PEPTIDE, rows)
    ).sound_records(PEPTIDE)
    assert (
        records_df.filter("ratio = record_no").count()
        == records_df.count()
        == len(rows)
    )
    assert column(records_df.filter("record_no = 12001"), "protein_description") == [
        long_text
    ]


def test_extra_columns_are_preserved(spark):
    header = (
        f"{HEADER},lab.note,peptide.score,median,SAMPLE,lab.note,protein.Entry,empty"
    )
    project = make_single_sample_folder(
        spark, f"{header}\nP,A,D,Regular,1,2,first,7.5,m,s,second,other,NULL"
    )
    flattened_row = exports.flatten_extras(project.sound_records(PEPTIDE)).first()
    assert flattened_row.extra_fields == [
        "SAMPLE=s",
        "lab.note=first",
        "median=m",
        "peptide.score=7.5",
    ]
    hit = project.hits()[0].first()
    assert (hit.sample, hit.protein_entry, hit.extras["lab.note"]) == (
        "S1",
        "P",
        "first",
    )
    assert project.extra_headers.first() == (
        "S1",
        ["lab.note", "peptide.score", "median", "SAMPLE", "empty"],
    )


def test_unusable_files_and_incomplete_samples_are_reported(spark):
    file_contents = {
        make_export_name("whole", 1, PEPTIDE): make_export_csv(PEPTIDE, [{}]),
        make_export_name("whole", 1, FRAGMENT): make_export_csv(FRAGMENT, []),
        make_export_name("half", 1, PEPTIDE): make_export_csv(PEPTIDE, [{}]),
        make_export_name("half", 1, FRAGMENT): make_export_csv(
            FRAGMENT, [{}], REQUIRED_COLUMNS[FRAGMENT][1:]
        ),
    }
    project = ExportFolder(files(spark, file_contents), NAMING)
    unusable_df = project.problems()["unusable_files"].select(
        "file_path", "missing_columns"
    )
    assert unusable_df.collect() == [
        (make_export_name("half", 1, FRAGMENT), ["protein.Entry"])
    ]
    assert project.problems()["incomplete_samples"].collect() == [("half", 1, 0)]
    assert column(project.hits()[0], "sample") == ["whole"]


def test_strict_validation_writes_report_before_raising(spark, tmp_path):
    file_name = make_export_name("S1", 1, PEPTIDE)
    invalid_files_df = files(
        spark, {file_name: make_export_csv(PEPTIDE, [], REQUIRED_COLUMNS[PEPTIDE][:-1])}
    )
    with pytest.raises(InputError, match=f"{file_name}.*precursor.pairLtoHRatio"):
        ingest.validate_headers(invalid_files_df, str(tmp_path), NAMING, strict=True)
    report_df = spark.read.parquet(
        f"{Store(spark, str(tmp_path)).latest()}/header_report"
    )
    assert column(report_df, "status") == ["missing_columns"]

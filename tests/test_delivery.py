"""Tests for the flat directory of CSV reports delivered to a lab. All exports are synthetic."""

import csv
import io
from pathlib import Path

import pytest

from ratioquant import FenceRule
from ratioquant.plans.delivery import (
    DELIVERY_RATIO_COLUMNS,
    DELIVERY_LOG_DIR,
    deliver_exports,
)
from ratioquant.plans.quantify import filter_merged_files
from ratioquant.queries.inputs import EXPORT_NAMING
from ratioquant.schema import (
    FRAGMENT,
    PEPTIDE,
    REQUIRED_COLUMNS,
    STATISTIC_COLUMNS,
    SUMMARY_COLUMNS,
)
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from ratioquant.sources.files import read_folder
from ratioquant.sources.merged import FLAT_LAYOUT, FLAT_NAMING
from ratioquant.sources.store import Store
from tests.builders import (
    column,
    make_export_name,
    make_export_csv,
    make_file_rows,
    heavy,
    index_by_key,
    light,
    make_ratio_rows,
    settings,
    table,
)

SAMPLE, WITHOUT_ROWS = "_S 1:µ", "S 10"
PROTEIN_ID_HEADERS = ["protein.Accession", "protein.Description", "protein.Entry"]


def create_project_files(spark):
    first_peptide = {
        "protein_entry": "Z",
        "ratio": 50,
        "protein_description": ' a,"b"\r',
        "lab.note": "µ",
        "median": "mine",
    }
    peptides = [
        [first_peptide, *make_ratio_rows({"B": [1, 2], None: [3]})],
        make_ratio_rows({"Z": [1] * 20, "LONE": [1]}),
    ]
    fragments = [
        make_ion(100, protein_entry=entry)
        for entry in ("A", "A", "Z", None)
        for make_ion in (heavy, light)
    ]
    extended_columns = [*REQUIRED_COLUMNS[PEPTIDE], "lab.note", "median"]
    file_contents = {
        make_export_name(SAMPLE, 9, PEPTIDE): make_export_csv(
            PEPTIDE, peptides[0], extended_columns
        ),
        make_export_name(SAMPLE, 10, PEPTIDE): make_export_csv(PEPTIDE, peptides[1]),
        make_export_name(SAMPLE, 9, FRAGMENT): make_export_csv(FRAGMENT, fragments),
        make_export_name(WITHOUT_ROWS, 1, PEPTIDE): make_export_csv(
            PEPTIDE, [], [*REQUIRED_COLUMNS[PEPTIDE], "its, own"]
        ),
        make_export_name(WITHOUT_ROWS, 1, FRAGMENT): make_export_csv(
            FRAGMENT, [heavy()]
        ),
        make_export_name("half", 1, PEPTIDE): make_export_csv(PEPTIDE, [{}]),
    }
    return table(spark, "export_files", make_file_rows(file_contents))


def read_report_columns(
    output_dir: Path, report: str, sample: str = SAMPLE
) -> dict[str, list[str]]:
    header, *records = csv.reader(
        io.StringIO(
            (output_dir / f"{sample}_{report}.csv").read_bytes().decode(), newline=""
        )
    )
    assert len(set(header)) == len(header) and all(
        len(record) == len(header) for record in records
    )
    return {
        name: [record[index] for record in records] for index, name in enumerate(header)
    }


@pytest.fixture(
    scope="module",
    params=[{}, {MAX_GROUP_ROWS: 2, MAX_BROADCAST_ROWS: 1}],
    ids=["whole", "split"],
)
def delivery(request, spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("delivery")
    with settings(spark, request.param):
        return output_dir, index_by_key(
            deliver_exports(
                create_project_files(spark), str(output_dir), EXPORT_NAMING
            ),
            "sample",
            "report",
        )


def test_writes_six_files_per_accepted_sample_with_matching_manifest(spark, delivery):
    output_dir, manifest = delivery
    expected_names = {
        f"{sample}_{report}.csv"
        for sample in (SAMPLE, WITHOUT_ROWS)
        for report in DELIVERY_RATIO_COLUMNS
    }
    assert {path.name for path in output_dir.iterdir()} == {
        *expected_names,
        DELIVERY_LOG_DIR,
    }
    assert {row.file_name for row in manifest.values()} == expected_names
    assert [manifest[SAMPLE, report][3:] for report in DELIVERY_RATIO_COLUMNS] == [
        (25, 3, "Z", "LONE", 77),
        (6, 2, "A", None, 6),
        (31, 4, "Z", None, 83),
        (25, 2, "Z", "Z", 25),
        (3, 3, "Z", "A", 3.5),
        (2, 2, "Z", "A", 2),
    ]
    assert {
        manifest[WITHOUT_ROWS, report][3:] for report in DELIVERY_RATIO_COLUMNS
    } == {(0, 0, None, None, 0)}
    log_dir = Store(spark, str(output_dir / DELIVERY_LOG_DIR)).latest()
    assert column(
        spark.read.parquet(f"{log_dir}/problems/incomplete_samples"), "sample"
    ) == ["half"]


def test_reports_use_lab_headers_and_only_merged_files_have_index_column(delivery):
    output_dir, _ = delivery
    peptides, pairs, unfiltered, filtered, proteins_unfiltered, proteins_filtered = (
        read_report_columns(output_dir, report) for report in DELIVERY_RATIO_COLUMNS
    )
    for merged, count in ((peptides, 25), (pairs, 6)):
        assert next(iter(merged.items())) == ("", list(map(str, range(count))))
    assert [
        peptides[name][0] for name in ("protein.Description", "lab.note", "median")
    ] == [' a,"b"\r', "µ", "mine"]
    assert [pairs[name][0] for name in ("SILAC_x", "SILAC_y", "matchType Match?")] == [
        "Heavy",
        "Light",
        "Yes",
    ]

    added_columns = {
        "ID #",
        "Type",
        *STATISTIC_COLUMNS,
        "overall quartile test?",
        "median.1",
    }
    assert (
        unfiltered.keys()
        == filtered.keys()
        == {*peptides, *pairs, *added_columns} - {""}
    )
    assert unfiltered["ID #"] == [
        *(f"P_{index}" for index in range(25)),
        *(f"F_{index}" for index in range(6)),
    ]
    assert filtered["ID #"] == unfiltered["ID #"][4:24] + unfiltered["ID #"][25:30]
    assert list(proteins_unfiltered) == list(proteins_filtered) == [
        *PROTEIN_ID_HEADERS,
        *SUMMARY_COLUMNS,
    ] and proteins_filtered["num_obs"] == ["21", "4"]
    assert read_report_columns(
        output_dir, "filtered", WITHOUT_ROWS
    ).keys() ^ filtered.keys() == {"its, own", "lab.note", "median.1"}


def test_filtering_delivered_merged_files_reproduces_protein_report(
    spark, delivery, tmp_path
):
    output_dir, _ = delivery
    files_df = read_folder(
        spark, str(output_dir), FLAT_LAYOUT.dialect, FLAT_NAMING.suffixes
    )
    proteins = (
        filter_merged_files(files_df, str(tmp_path))
        .proteins_filtered.orderBy("report_position")
        .collect()
    )
    formatted_rows = [
        tuple("" if value is None else str(value) for value in row[1:-1])
        for row in proteins
    ]
    assert formatted_rows == list(
        zip(*read_report_columns(output_dir, "filtered_protein").values())
    )


def test_rerun_overwrites_reports_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("the lab's own")
    deliver_exports(create_project_files(spark), str(tmp_path), EXPORT_NAMING)
    manifest_df = deliver_exports(
        create_project_files(spark),
        str(tmp_path),
        EXPORT_NAMING,
        rule=FenceRule(min_obs=50),
    )
    assert column(manifest_df.filter("report LIKE 'filtered%'"), "records") == [0] * 4
    assert (
        read_report_columns(tmp_path, "filtered")["ID #"] == []
        and len(read_report_columns(tmp_path, "unfiltered")["ID #"]) == 31
    )
    assert (
        len(list(tmp_path.iterdir())) == 14
        and (tmp_path / "notes.csv").read_text() == "the lab's own"
    )

"""Tests for the filtering step on flat merged files. The malformed files and records are synthetic."""

import csv
import io
import re

import numpy as np
import pandas as pd
import pytest

from ratioquant.functions.csv_text import NULL_TOKENS
from ratioquant.plans.quantify import filter_merged_files
from ratioquant.queries.exports import filter_merged_folder
from ratioquant.schema import FRAGMENT, PEPTIDE
from ratioquant.sources.merged import FLAT_SUFFIXES
from ratioquant.sources.store import Store
from tests.builders import column, read_csv_records, make_file_rows, index_by_key, table

REQUIRED_HEADERS = {
    PEPTIDE: [
        "protein.Entry",
        "protein.Accession",
        "protein.Description",
        "precursor.pairLtoHRatio",
    ],
    FRAGMENT: ["protein.Entry", "L/H Ratios"],
}
PEPTIDE_HEADER = ",".join(REQUIRED_HEADERS[PEPTIDE])


def test_reports_preserve_per_sample_columns_and_list_rejected_input(
    spark, tmp_path, any_group_size
):
    file_contents = {
        (
            "A",
            PEPTIDE,
        ): f'﻿,{PEPTIDE_HEADER},"a,\nb",median\r\n7,P,µ,"two\r\n\r\n""lines""", 1e0 ,x,m\r\n\r\n7,P,B\r\n',
        (
            "A",
            FRAGMENT,
        ): 'L/H Ratios,protein.Entry,SILAC_x\n9,P,\n1,P,Heavy\ninf,P,NA\n#DIV/0!,P,\n1,P,\n1,P,"open',
        ("B", PEPTIDE): f"{PEPTIDE_HEADER},only in B\n",
        ("B", FRAGMENT): "protein.Entry,L/H Ratios\nQ,2\nQ,2",
        ("half", PEPTIDE): f"{PEPTIDE_HEADER}\nP,A,D,1\nP,A,D,1\n",
        ("half", FRAGMENT): "protein.Entry,fragment.str\nP,y3\n",
    }
    rows = make_file_rows(
        {
            sample + FLAT_SUFFIXES[kind]: text
            for (sample, kind), text in file_contents.items()
        },
        "utf-8",
    )
    rows[3]["file_bytes"] = rows[3]["file_bytes"].replace(b"Q", b"\xb5")
    filter_merged_files(table(spark, "merged_files", rows), str(tmp_path))
    version_dir = Store(spark, str(tmp_path)).latest()

    scored_a, scored_b = (
        read_csv_records(f"{version_dir}/scored/sample={sample}") for sample in "AB"
    )
    assert [scored_a[0][name] for name in REQUIRED_HEADERS[PEPTIDE]] == [
        "P",
        "µ",
        'two\r\n\r\n"lines"',
        "1.0",
    ]
    assert (scored_a[0]["a,\nb"], scored_a[0]["median.1"]) == ("x", "m")
    assert [row["L/H Ratios"] for row in scored_a] == [
        "",
        "9",
        "1",
        "inf",
        "#DIV/0!",
        "1",
    ]
    assert [
        row["ID #"] for row in read_csv_records(f"{version_dir}/survivors/sample=A")
    ] == ["P_0", "F_1", "F_4"]
    assert (
        scored_a[0].keys() ^ scored_b[0].keys()
        == {"a,\nb", "median.1", "SILAC_x", "only in B"}
        and "" not in scored_a[0]
    )
    assert scored_b[0]["protein.Entry"] == "�" and not read_csv_records(
        f"{version_dir}/scored/sample=half"
    )

    def read_problem_column(table_name: str, column_name: str) -> list:
        return column(
            spark.read.parquet(f"{version_dir}/problems/{table_name}"), column_name
        )

    assert read_problem_column("bad_records", "raw_text") == ['1,P,"open', "7,P,B"]
    assert read_problem_column("unusable_files", "missing_columns") == [["L/H Ratios"]]
    assert read_problem_column("incomplete_samples", "sample") == ["half"]


def test_filter_merged_folder_matches_python_reference(spark, medium_tables):
    valid_files = {}
    for file in pd.read_parquet(f"{medium_tables}/merged_files.parquet").itertuples():
        path_match = re.fullmatch(
            r"([^/]+)_(peptide|fragment)MergedAndPreprocessed\.csv", file.file_path
        )
        text = io.StringIO(file.file_bytes.decode("utf-8-sig", "replace"), newline="")
        header, *records = list(csv.reader(text)) or [[]]
        if path_match and set(REQUIRED_HEADERS[path_match[2]]) <= set(header):
            valid_files[path_match.groups()] = [
                {
                    key: value
                    for key in REQUIRED_HEADERS[path_match[2]]
                    if (value := record[header.index(key)]) not in NULL_TOKENS
                }
                for record in records
                if len(record) == len(header)
            ]
    groups = {}
    for sample, kind in sorted(valid_files, key=lambda key: key[1] == FRAGMENT):
        for record in (
            valid_files[sample, kind]
            if {(sample, PEPTIDE), (sample, FRAGMENT)} <= valid_files.keys()
            else ()
        ):
            ratio = pd.to_numeric(
                record.get(REQUIRED_HEADERS[kind][-1], "").strip(), errors="coerce"
            )
            group = groups.setdefault((sample, record.get("protein.Entry")), [])
            group.append((record.get("protein.Description"), ratio))

    expected = {}
    for (sample, protein), rows in groups.items():
        ratios = np.array([ratio for _, ratio in rows if np.isfinite(ratio)])
        if protein is not None and len(ratios) > 1:
            q1, q3 = np.quantile(ratios, [0.25, 0.75])
            within_fences = (ratios >= max(q1 - 0.2 * (q3 - q1), 0)) & (
                ratios <= q3 + 0.2 * (q3 - q1)
            )
            passes_cv = ratios.mean() != 0 and ratios.std() / ratios.mean() <= 0.2
            inliers = ratios[
                within_fences if len(ratios) > 2 else [passes_cv, passes_cv]
            ]
            if len(inliers):
                expected[sample, protein] = (
                    rows[0][0],
                    inliers.mean(),
                    len(inliers),
                    np.median(ratios),
                    len(ratios),
                )
    columns = (
        "sample",
        "protein_entry",
        "protein_description",
        "mean",
        "num_obs",
        "median_before",
        "num_obs_before",
    )
    actual = index_by_key(
        filter_merged_folder(spark, medium_tables).select(*columns), *columns[:2]
    )
    assert {key: row[2:] for key, row in actual.items()} == {
        key: pytest.approx(row) for key, row in expected.items()
    }

"""End-to-end CLI tests, from input directories to written reports."""

from pathlib import Path

import pytest

from ratioquant.cli import main
from ratioquant.schema import FRAGMENT, PEPTIDE, REQUIRED_COLUMNS
from ratioquant.sources.merged import FLAT_SUFFIXES
from ratioquant.sources.store import Store
from tests.builders import (
    column,
    read_csv_records,
    make_export_name,
    make_export_csv,
    heavy,
    light,
)


@pytest.fixture
def project(spark, tmp_path) -> Path:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for injection, ratio in ((9, 1.0), (10, 1.5), (11, 8.0)):
        peptide = {
            "ratio": ratio,
            "protein_description": 'Kinase, µ "long"',
            "lab.note": f"note {injection}",
        }
        csv_by_kind = {
            PEPTIDE: make_export_csv(
                PEPTIDE, [peptide], [*REQUIRED_COLUMNS[PEPTIDE], "lab.note"]
            ),
            FRAGMENT: make_export_csv(
                FRAGMENT,
                [heavy(100), light(100 * ratio + 25)][: 1 if ratio == 8 else 2],
            ),
        }
        for kind, content in csv_by_kind.items():
            (export_dir / make_export_name("S 1", injection, kind)).write_bytes(
                content.encode("latin-1")
            )
    (export_dir / make_export_name("S 10", 1, PEPTIDE)).touch()
    return export_dir


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> Path:
        assert main([str(arg) for arg in args]) == 0
        return Path(capsys.readouterr().out.strip())

    return run_cli


def test_preprocess_then_filter_matches_quantify(spark, run, project, tmp_path):
    quantify_dir = run("quantify", project, tmp_path / "at once", "--prefix", "EXP_")
    run("preprocess", project, tmp_path / "merged", "--prefix", "EXP_")
    filter_dir = run("filter", tmp_path / "merged", tmp_path / "in steps")

    for report in ("scored", "proteins_filtered"):
        assert read_csv_records(
            quantify_dir / report / "sample=S 1"
        ) == read_csv_records(filter_dir / report / "sample=S 1")
    (protein,) = read_csv_records(quantify_dir / "proteins_filtered" / "sample=S 1")
    assert (protein["protein.Description"], protein["median"], protein["num_obs"]) == (
        'Kinase, µ "long"',
        "1.5",
        "3",
    )
    assert [
        row["lab.note"]
        for row in read_csv_records(quantify_dir / "survivors" / "sample=S 1")
    ] == ["note 10", "", ""]
    assert column(
        spark.read.parquet(f"{quantify_dir}/problems/unusable_files"), "status"
    ) == ["empty"]
    assert column(
        spark.read.parquet(f"{quantify_dir}/problems/incomplete_samples"), "sample"
    ) == ["S 10"]


def test_filter_applies_iqr_factor_to_flat_merged_files(run, tmp_path):
    csv_by_kind = {
        PEPTIDE: ",protein.Entry,protein.Accession,protein.Description,precursor.pairLtoHRatio\n4,P,A,D,1\n",
        FRAGMENT: ",protein.Entry,fragment.str,L/H Ratios\n0,P,y3,2\n0,P,y4,3\n",
    }
    for kind, content in csv_by_kind.items():
        (tmp_path / f"lab{FLAT_SUFFIXES[kind]}").write_text(content)
    output_dir = run("filter", tmp_path, tmp_path / "reports", "--iqr-factor", "1.5")
    assert [
        row["ID #"] for row in read_csv_records(output_dir / "survivors" / "sample=lab")
    ] == ["P_0", "F_0", "F_1"]


def test_delivery_can_be_written_to_input_dir_and_refiltered(run, project, tmp_path):
    assert (
        run("deliver", project, project, "--prefix", "EXP_", "--min-obs", "6")
        == project
    )
    assert len(list(project.glob("S 1_*.csv"))) == 6
    assert len((project / "S 1_filtered.csv").read_text().splitlines()) == 1
    refiltered_dir = run("filter", project, tmp_path / "again")
    assert [
        row["lab.note"]
        for row in read_csv_records(refiltered_dir / "survivors" / "sample=S 1")
    ] == ["note 10", "", ""]


def test_ingest_is_incremental(spark, run, project, tmp_path):
    first_batch_dir = run("ingest", project, tmp_path / "loaded", "--prefix", "EXP_")
    assert column(spark.read.parquet(f"{first_batch_dir}/peptide"), "injection") == [
        "009",
        "010",
        "011",
    ]
    (project / make_export_name("S2", 1, PEPTIDE)).write_text(
        make_export_csv(PEPTIDE, [{}])
    )
    second_batch_dir = run("ingest", project, tmp_path / "loaded", "--prefix", "EXP_")
    assert column(spark.read.parquet(f"{second_batch_dir}/peptide"), "sample") == ["S2"]


def test_query_and_fence_commands_write_matching_counts(
    spark, run, small_tables, tmp_path
):
    query_dir = run(
        "query", small_tables, tmp_path / "named", "--name", "fence_any_table"
    )
    events_path = f"{small_tables}/events.parquet"
    fence_dir = run(
        "fence",
        events_path,
        tmp_path / "fenced",
        "--by",
        "event_type",
        "--value",
        "value",
    )
    counts = [
        column(spark.read.parquet(path), "num_obs")
        for path in (f"{query_dir}/fence_any_table", f"{fence_dir}/pools")
    ]
    assert counts[0] == counts[1] != []


def test_query_side_outputs_are_written_next_to_result(
    spark, run, small_tables, tmp_path
):
    output_dir = run(
        "query", small_tables, tmp_path, "--name", "build_spectral_library"
    )
    library_df = spark.read.parquet(
        f"{Store(spark, f'{output_dir}/outputs').latest()}/library"
    )
    assert (
        library_df.count()
        == spark.read.parquet(f"{output_dir}/build_spectral_library").count()
        > 0
    )


def test_invalid_input_exits_with_error_message(project, tmp_path, capsys):
    assert (
        main(
            [
                "validate",
                str(project),
                str(tmp_path / "report"),
                "--prefix",
                "EXP_",
                "--strict",
            ]
        )
        == 1
    )
    assert make_export_name("S 10", 1, PEPTIDE) in capsys.readouterr().err
    assert main(["quantify", str(tmp_path / "nowhere"), str(tmp_path / "results")]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["filter", "in", "out", "--min-obs", "0"])


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100
    assert all(line.endswith(".") for line in lines)

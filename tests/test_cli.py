"""End-to-end CLI tests, from input files to output files."""

from pathlib import Path

import pytest

from screentide.catalog import get_jobs
from screentide.cli import main
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        "header\n2021-01-01 10:00:00,1,20-M,A,10,1,0,0\n"
    )
    (tmp_path / "in/2.csv").write_text(
        "en-tête\n2021-01-01 23:00:00,2,20-H,A,30,1,0,0\n", "utf-8"
    )
    (tmp_path / "lookup.csv").write_text("application,category\nA,social\n")
    return f"--activity {tmp_path}/in/1.csv {tmp_path}/in/2.csv --categories {tmp_path}/lookup.csv"


def test_report_then_analysis(spark, files, tmp_path):
    report_args = f"report {files} --french --output {tmp_path}/report".split()
    main(report_args)
    with pytest.raises(SystemExit, match="report already exists"):
        main(report_args)
    main(f"analyse --report {tmp_path}/report --output {tmp_path}/out".split())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/age_band_counts"), [("15-25 ans", 2)]
    )
    men_series_df = spark.read.parquet(f"{tmp_path}/out/men_series").select(
        "criterion", "value", "index"
    )
    assert_rows(men_series_df, [("sexe", 10, None), ("sexe", 30, 10)])


def test_refresh_archive_and_ingest(spark, files, tmp_path):
    main(
        f"refresh {files} --target {tmp_path}/state --output {tmp_path}/refreshed".split()
    )
    noncanonical_args = files.replace("/in/", "/in/../in//")
    main(
        f"refresh {noncanonical_args} --target {tmp_path}/state --output {tmp_path}/again".split()
    )
    assert_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("again", "refreshed"))
    )
    status_counts_df = (
        spark.read.parquet(f"{tmp_path}/refreshed").groupBy("day_status").count()
    )
    assert_rows(status_counts_df, [("kept", 3), ("new", 3)])
    archive_args = f"archive --activity {tmp_path}/in --target {tmp_path}/archive --days 2021-01-02"
    main(f"{archive_args} --output {tmp_path}/manifest".split())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/manifest").select("total_time"), [(30,)]
    )
    main(f"ingest --landing {tmp_path}/in --target {tmp_path}/table".split())
    assert spark.read.parquet(f"{tmp_path}/table/activity").count() == 2


def test_runs_named_job_on_data_directory(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "gender_code_census",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, "SELECT * FROM ${gender_code_census}", small_dir)
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(
            [
                "run",
                "gender_code_census",
                "--data",
                small_dir,
                "--target",
                f"{tmp_path}/t",
            ]
        )


def test_follow_streams_activity_feed(spark, small_dir, tmp_path):
    options = (
        f"--feed {small_dir}/activity_feed.parquet --target {tmp_path}/live".split()
    )
    main(["follow", "late-rows", *options, "--output", f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, "SELECT * FROM ${stream_late_rows}", small_dir)
    with pytest.raises(SystemExit, match="--categories"):
        main(["follow", "comparison", *options])


def test_lists_every_job_with_documented_description(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(get_jobs())
    jobs_markdown = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert all(description.endswith(".") for _, description in listed_jobs)
    assert all(
        f"| `{name}` | {description} |" in jobs_markdown
        for name, description in listed_jobs
    )

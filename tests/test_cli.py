from __future__ import annotations

from pathlib import Path

import pytest

from starmart.cli import main
from starmart.sources.extracts import EXTRACT_SCHEMAS, read_parquet
from starmart.sources.warehouse import TargetBusyError
from tests.support import assert_matches_definition


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "warehouse_build" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(spark, example, target, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--calendar",
        "1996-02-01..1996-03-31",
        "--target",
        target,
        "--output",
        output,
    ]
    main(["dimensions_build", "--source", example, *options])
    assert (
        spark.read.parquet(output).filter("table_name = 'date_dim'").count()
        == 29 + 31 + 1
    )


def test_reads_tpch_sources_from_catalog(spark, example, tmp_path):
    spark.sql("CREATE SCHEMA tpch")
    for name in EXTRACT_SCHEMAS:
        df = read_parquet(spark, example, name).drop("loaded_at")
        df.write.saveAsTable(f"tpch.{name.removeprefix('src_')}")
    output = str(tmp_path / "result")
    main(
        [
            "sales_by_region",
            "--source",
            "tpch",
            "--catalog",
            "--tpch",
            "--output",
            output,
        ]
    )
    assert_matches_definition(spark.read.parquet(output), "sales_by_region", example)


def test_release_and_unused_commands_after_killed_run(spark, example, target, capsys):
    job_args = ["parts_dim", "--source", example, "--target", target]
    main(job_args)
    Path(target, "_runs", "2.started").write_text('"killed"')
    with pytest.raises(TargetBusyError):
        main(job_args)
    main(["release", "--target", target])
    main(job_args)
    assert "bolt" in capsys.readouterr().out

    main(["unused", "--target", target])
    [superseded_path] = capsys.readouterr().out.splitlines()
    assert superseded_path.startswith(f"file:{target}/parts_dim/data-1-")

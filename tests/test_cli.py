from datetime import date
from pathlib import Path

import pytest

from funnelbook.cli import main
from funnelbook.config import read_config
from funnelbook.jobs import JOBS
from tests.support import make_deal, collect_sorted_rows, write_tables

REPO_ROOT = Path(__file__).parents[1]


def test_every_job_is_listed_and_documented(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_job_runs_with_custom_rules_tables_and_as_of_date(spark, tmp_path):
    deals = [
        make_deal(1, company_id=5, renewal_date="2030-01-11"),
        make_deal(2, deal_name="Sandbox"),
    ]
    (tmp_path / "firms.csv").write_text("no,title\n5,Alder\n")
    (tmp_path / "site.toml").write_text(f"""
        [rules]
        test_name_terms = ["Sandbox"]
        [tables.companies]
        path = "{tmp_path / "firms.csv"}"
        format = "csv"
        options = {{ header = "true" }}
        columns = {{ company_id = "no", company_name = "title" }}
    """)
    input_args = [
        "--source",
        write_tables(tmp_path / "in", deals=deals),
        "--config",
        str(tmp_path / "site.toml"),
    ]
    main(
        [
            "deal_details",
            *input_args,
            "--as-of",
            "2030-01-01",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        saved_df, "deal_id", "company_name", "days_until_renewal"
    ) == [(1, "Alder", 10)]


def test_snapshot_date_defaults_to_today(spark, data_dir, tmp_path, capsys):
    start_date = date.today()
    main(
        [
            "deal_matrix_snapshots",
            "--source",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    (partition_dir,) = (tmp_path / "matrix_snapshots").iterdir()
    assert start_date <= date.fromisoformat(partition_dir.name[-10:]) <= date.today()
    assert "row_count" in capsys.readouterr().out


def test_set_option_parses_typed_parameters(spark, data_dir, tmp_path):
    main(
        [
            "deal_sample",
            "--source",
            str(data_dir / "sf0.001"),
            "--set",
            "n=3",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


@pytest.mark.parametrize(
    "arguments", ["stage_map", "stage_map --source x --as-of 2026-01-01", "no_such_job"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_read_config_accepts_example_and_rejects_unknown_rule(tmp_path):
    rules, tables = read_config(REPO_ROOT / "examples" / "warehouse.toml")
    assert (rules.renewal_horizon_days, len(tables["raw_deals"])) == (60, 2)
    (tmp_path / "site.toml").write_text("[rules]\nsub_category = 'x'\n")
    with pytest.raises(ValueError, match="sub_category"):
        read_config(tmp_path / "site.toml")

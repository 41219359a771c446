"""Tests for the CLI and the site config file."""

import shlex
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.config import PASSWORD_ENV_VAR, SiteConfig
from tallyhouse.settings import DEFAULT_RULES
from tallyhouse.sinks.keyed_table import KeyedTable
from tests.support.compare import collect_tuples
from tests.support.tables import (
    SINGLE_PART_FILENAME,
    DRIFT_EXAMPLE_ROWS,
    make_csv_bytes,
    read_published_files,
    make_source_rows,
    write_table,
    write_tree,
)

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "site.example.toml"


@pytest.fixture
def run(spark, tmp_path):
    for table_name, rows in (
        make_source_rows() | {"stock_history": DRIFT_EXAMPLE_ROWS}
    ).items():
        write_table(tmp_path / "tables" / f"{table_name}.parquet", table_name, rows)
    return lambda command: cli.main(shlex.split(command.replace("@", f"{tmp_path}/")))


def test_loads_example_config(monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    config = SiteConfig.load(EXAMPLE_SETTINGS)
    assert config.rules == DEFAULT_RULES
    assert (config.database.url, config.database.password) == (
        "jdbc:postgresql://db.example:5432/stock",
        "made-up",
    )
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    "text", ["[rule]", "[rules]\nlangauge = 'ENG'", "[report]\ntest = true"]
)
def test_unknown_config_key_raises(tmp_path, text):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(TypeError, match="unexpected keyword"):
        SiteConfig.load(tmp_path / "site.toml")


def test_missing_required_argument_exits():
    with pytest.raises(SystemExit):
        cli.main(["export-branch", "--company", "HQ", "--output", "anywhere"])


def test_requires_database_config_without_tables_option(run):
    with pytest.raises(ValueError, match=r"\[database\]"):
        run("daily --output @out")


def test_export_applies_config_file(run, tmp_path):
    (tmp_path / "site.toml").write_text("[rules]\nadjustment_zone = 'L1'")
    branch_args = "--company HQ --branch 0"
    run(
        f"export-branch --tables @tables {branch_args} --at 2026-02-03T04:05 --output @out --config @site.toml"
    )
    exported_csv = read_published_files(tmp_path / "out")[
        f"2026-02/Stock_2026-02-03_0405.csv/{SINGLE_PART_FILENAME}"
    ]
    assert exported_csv.endswith(b",100.0,35.0,5.0,40.0\n")


def test_daily_run_outbox_can_be_compacted_and_read(spark, run, tmp_path):
    history_args = "--history @tables/stock_history.parquet"
    run(
        f"daily --tables @tables {history_args} --at 2026-01-03T08:00 --output @out --config {EXAMPLE_SETTINGS}"
    )
    run("compact @out/chat_outbox")
    run("read @out/chat_outbox --output @alerts")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/alerts"), "doc_id") == [
        ("0/report_2026-01-03_0800",)
    ]
    with pytest.raises(FileNotFoundError):
        run("read @nowhere")


def test_load_day_selects_by_filename_and_overwrites_on_rerun(spark, run, tmp_path):
    for code in "AB":
        write_tree(
            tmp_path / "in",
            {
                "d/Stock_2026-01-09.csv": make_csv_bytes(
                    f"{code},,1,1,0,100", "TOTAL,,1,1,0,100"
                )
            },
        )
        run("load-day --files @in --at 2026-01-09 --output @out")
        loaded_df = KeyedTable.open(spark, f"{tmp_path}/out/days").read()
        assert collect_tuples(loaded_df, "day", "depot", "prod_cd") == [
            (date(2026, 1, 9), "d", code)
        ]


def test_query_prints_result_rows(run, capsys):
    run("query waiting_stock --tables @tables")
    assert "P1" in capsys.readouterr().out

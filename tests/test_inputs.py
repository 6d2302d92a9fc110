"""Test file ingestion of raw tables and CSV deliveries, and running jobs through the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pytest

from shelfcast import cli
from shelfcast.plans import ingest, ingest_sql, panel, panel_sql
from shelfcast.schema import InputError
from shelfcast.sources.deliveries import read_lines
from shelfcast.sources.tables import Workspace
from tests import awkward_chain
from tests.support import assert_same_rows, list_files_recursively, run_sql


def test_builds_panel_from_csv_tables(spark, awkward_dir, tmp_path):
    tables = awkward_chain.build_tables()
    tables["retail_calendar"] = tables["retail_calendar"].rename_columns(
        {"snap_ca": "snap_CA"}
    )
    for name in ("unit_sales", "retail_calendar", "sell_prices"):
        reordered = tables[name].select(sorted(tables[name].column_names))
        pyarrow.csv.write_csv(reordered, tmp_path / f"{name}.csv")
    assert_same_rows(
        panel.base_panel(spark, str(tmp_path)), run_sql(panel_sql.PANEL, awkward_dir)
    )


def test_missing_column_is_reported_in_error(spark, tmp_path):
    tables = awkward_chain.build_tables()
    tables["sell_prices"] = tables["sell_prices"].drop_columns("wm_yr_wk")
    with pytest.raises(InputError, match="sell_prices lacks the column.* wm_yr_wk"):
        panel.base_panel(spark, awkward_chain.write(tmp_path, tables))


def test_invalid_date_is_reported_in_error(spark, tmp_path):
    tables = awkward_chain.build_tables()
    calendar = tables["retail_calendar"]
    dates = [
        date.replace("2021-02-28", "2021-02-30")
        for date in calendar["date"].to_pylist()
    ]
    tables["retail_calendar"] = calendar.set_column(1, "date", [dates])
    with pytest.raises(Exception, match="unreadable calendar date '2021-02-30'"):
        panel.base_panel(spark, awkward_chain.write(tmp_path, tables))


@pytest.mark.parametrize("name", ["unit_sales", "sell_prices"])
def test_duplicate_series_or_conflicting_price_raises(spark, tmp_path, name):
    tables = awkward_chain.build_tables()
    week = awkward_chain.make_week_key(274)
    conflicting_price = awkward_chain.table("sell_prices", [("CA_1", "tea", week, 99)])
    duplicate = conflicting_price if name == "sell_prices" else tables[name].slice(0, 1)
    tables[name] = pa.concat_tables([tables[name], duplicate])
    with pytest.raises(Exception, match="a day comes twice for the series tea_CA_1"):
        panel.holdout_wide_view(spark, awkward_chain.write(tmp_path, tables)).collect()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, count in {"long.csv": 3000, "short.csv": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\r\n" for n in range(1, count + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    lines_df = read_lines(session, [str(tmp_path)])
    counts_df = lines_df.selectExpr(
        "count(*)", "count_if(line_text = file_name || ' ' || line_no)"
    )
    assert counts_df.first() == (3002, 3002)


def test_csv_ingestion_is_idempotent_and_reprocesses_changed_inputs(
    spark, awkward_dir, tmp_path
):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table_name, files in awkward_chain.CSV_FILES.items():
        csv_dir = source_dir / table_name.removesuffix("_lines")
        csv_dir.mkdir(parents=True)
        for name in filter(str.isascii, files):
            (csv_dir / name).write_text(
                "".join(f"{line or ''}\n" for line in files[name])
            )
    expected = run_sql(ingest_sql.INGESTED_PANEL, awkward_dir)
    assert_same_rows(ingest.csv_to_panel(spark, str(source_dir), output_dir), expected)
    reasons_df = (
        Workspace(spark, output_dir).table("quarantine/sales").read().select("reason")
    )
    assert {reason for (reason,) in reasons_df.collect()} == {
        "header",
        "fields",
        "value",
    }

    files_before = list_files_recursively(output_dir)
    ingest.csv_to_panel(spark, str(source_dir), output_dir)
    assert list_files_recursively(output_dir) == files_before

    (source_dir / "price_csv/z.csv").write_text(
        "item_id,store_id,wm_yr_wk,sell_price\ntea,CA_1,2,8\n"
    )
    assert (
        ingest.csv_to_panel(spark, str(source_dir), output_dir)
        .filter("d = 10")
        .first()
        .sell_price
        == 8
    )
    rebuilt = {
        path.relative_to(output_dir).parts[0]
        for path in list_files_recursively(output_dir) - files_before
    }
    assert rebuilt == {"delivered_prices", "delivered_panel", "quarantine"}


def test_cli_passes_options_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["tail_days", *path_args, "--length", "2", "--no-keep-ids"])
    saved_df = Workspace(spark, str(tmp_path)).table("results/tail_days").read()
    assert (
        saved_df.columns == ["d_1940", "d_1941"] and "d_1941" in capsys.readouterr().out
    )


def test_cli_does_not_copy_already_saved_table(spark, awkward_dir, tmp_path):
    cli.main(["ingest_prices_csv", "--input", awkward_dir, "--output", str(tmp_path)])
    assert (
        Path(tmp_path, "delivered_prices").exists()
        and not Path(tmp_path, "results").exists()
    )


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["base_panel", "--input", str(tmp_path), "--output", str(tmp_path)])
    assert "neither unit_sales.parquet nor unit_sales.csv" in capsys.readouterr().err

"""Tests for the CLI, using the shared SparkSession."""

import gzip
import re
from pathlib import Path

import pytest

from pagetide import cli
from pagetide.catalog import get_named_queries
from pagetide.sources.silver import silver_table
from tests.support import (
    assert_rows_equal,
    at,
    run_sql_definition,
    dump_path,
    create_dataframe,
    march,
    silver_rows,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_list_shows_all_queries_with_descriptions(run):
    lines = run("list").splitlines()
    assert (
        "report_daily_traffic: Total article traffic per day, in date order." in lines
    )
    assert len(lines) > 80


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        get_named_queries()
    )


def test_query_writes_output_to_parquet(spark, run, awkward, tmp_path):
    run(f"query report_pareto --data {awkward} --output {tmp_path}")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), run_sql_definition(awkward, "report_pareto")
    )


def test_unknown_query_exits_with_error_message(run, awkward, capsys):
    with pytest.raises(SystemExit):
        run(f"query no_such_thing --data {awkward}")
    assert "no query named no_such_thing" in capsys.readouterr().err


def test_commands_build_medallion_layers_end_to_end(
    spark, run, awkward, tmp_path, monkeypatch
):
    assert "landed" in run(f"ingest-month 2026 3 --data {awkward} --lake {tmp_path}")
    assert "bronze/" not in run(f"verify-bronze 2026 3 --lake {tmp_path}")
    run(f"silver-month 2026 3 --lake {tmp_path} --domains de")
    run(f"watch-bronze --lake {tmp_path} --domains de")
    assert_rows_equal(
        *(
            spark.read.parquet(str(tmp_path / name))
            for name in ("silver", "live/silver")
        )
    )
    run(f"gold-month 2026 3 --lake {tmp_path}")
    assert "Hund (6)" in run(
        f"dashboard --lake {tmp_path} --into {tmp_path}/dashboard --top 5"
    )
    assert "view_delta_pct" in spark.read.parquet(f"{tmp_path}/dashboard/rows").columns
    monkeypatch.setenv(cli.DASHBOARD_DATA_ENV_VAR, str(tmp_path / "silver"))
    assert "Hund (6)" in run(
        f"dashboard --lake {tmp_path} --into {tmp_path}/dashboard --top 5"
    )
    columns = spark.read.parquet(f"{tmp_path}/dashboard/rows").columns
    assert "view_delta_pct" not in columns and columns[-2:] == [
        "rank_volume",
        "rank_trending",
    ]


def test_builds_daily_partitions_from_directories_outside_bronze_layout(
    spark, run, tmp_path
):
    for day, views in [(1, 500), (2, 750)]:
        input_dir = tmp_path / f"day{day:02d}"
        input_dir.mkdir()
        (input_dir / "hour.gz").write_bytes(gzip.compress(b"en Cat %d 0" % views))
        run(f"silver-day {march(day)} --lake {tmp_path} --files {input_dir}")
    run(f"gold-backfill --lake {tmp_path}")
    gold_df = spark.read.parquet(str(tmp_path / "gold/daily"))
    assert_rows_equal(
        gold_df.select("date", "view_delta_pct"), [(march(1), 0.0), (march(2), 50.0)]
    )


def test_maintenance_commands_propagate_late_arriving_data_to_gold(
    spark, run, tmp_path
):
    def make_row(line_id, day, title, views, landed_day):
        return line_id, dump_path(day), "en", title, str(views), "0", at(landed_day, 1)

    def read_cat_page_rows(table, column):
        return (
            spark.read.parquet(f"{tmp_path}/lake/gold/{table}")
            .filter("page_title = 'Cat'")
            .select("date", column)
        )

    lake_args = f"--lake {tmp_path}/lake"
    data_and_lake_args = f"--data {tmp_path} {lake_args}"
    rows = [make_row(1, 1, "Cat", 500, 1), make_row(2, 1, "Bot", 9000, 1)]
    write_tables(tmp_path, hourly_views=rows)
    run(f"rows-to-gold 2026 3 {data_and_lake_args}")
    run(f"gold-add-day 2026-03-01 {lake_args}")

    rows += [make_row(3, 1, "Cat", 500, 3), make_row(4, 2, "Cat", 1500, 2)]
    write_tables(tmp_path, hourly_views=rows, traffic_labels=[("Bot", 1, at(3))])
    run(f"silver-merge-late {data_and_lake_args}")
    run(f"gold-restate 2026-03-01 {lake_args}")
    run(f"silver-redo-day 2026-03-02 {data_and_lake_args}")
    run(f"gold-add-day 2026-03-02 {lake_args}")
    run(f"gold-scores {lake_args}")
    run(f"gold-purge 2026 3 {data_and_lake_args}")
    assert_rows_equal(
        read_cat_page_rows("daily", "view_delta_pct"),
        [(march(1), 0.0), (march(2), 50.0)],
    )
    assert_rows_equal(
        read_cat_page_rows("scores", "abs_change"), [(march(1), None), (march(2), 500)]
    )
    assert_rows_equal(
        read_cat_page_rows("growth-2026-03", "rank_volume"),
        [(march(1), 1), (march(2), 1)],
    )


def test_watch_scores_reflects_silver_corrections(spark, run, tmp_path):
    silver = silver_table(spark, f"{tmp_path}/silver")
    for views_by_day, expected_change in [({1: 10, 2: 50}, 40), ({2: 30}, 20)]:
        silver.replace_partitions(
            create_dataframe(spark, silver_rows({"Cat": views_by_day}), "daily_totals")
        )
        run(f"watch scores --rows {silver.path} --into {tmp_path}/live --buckets 2")
        scores = spark.read.parquet(f"{tmp_path}/live/scores")
        assert_rows_equal(
            scores.select("date", "prev_date", "abs_change"),
            [(march(2), march(1), expected_change)],
        )


def test_history_and_archive_commands(spark, run, tmp_path):
    rows = [
        (line_id, dump_path(1), "en", "Cat", "111", "0", at(day))
        for line_id, day in [(1, 2), (2, 5)]
    ]
    data_and_lake_args = (
        f"--data {write_tables(tmp_path, hourly_views=rows)} --lake {tmp_path}/lake"
    )
    run(f"silver-history {data_and_lake_args}")
    assert "111" in run(f"silver-as-of 2026-03-03T00:00 --lake {tmp_path}/lake")
    run(f"archive-bronze {data_and_lake_args}")
    assert spark.read.parquet(f"{tmp_path}/lake/archive/days").first().hour_views == [
        222
    ]


def test_watch_commands_process_available_rows_and_exit(spark, run, tmp_path):
    def write_input(subdir, row, table):
        create_dataframe(spark, [row], table).write.parquet(str(tmp_path / subdir))

    def read_output(subdir, *columns):
        return spark.read.parquet(str(tmp_path / subdir)).select(*columns)

    write_input(
        "rows", (1, dump_path(2), "en", "Cat", "1500", "0", at(9)), "hourly_views"
    )
    write_input("silver", ("Cat", 500, 2026, 3, 1), "daily_totals")
    write_input("files", ("address", 200, at(1), None), "dump_files")
    write_input("attempts", (1, "address", at(1, 1), "ok", None), "upload_log")
    run(f"watch bursts --rows {tmp_path}/rows --into {tmp_path}/a")
    run(f"watch-spikes --rows {tmp_path}/rows --lake {tmp_path} --into {tmp_path}/b")
    run(f"watch-sites --rows {tmp_path}/rows --into {tmp_path}/c")
    run(
        f"watch-uploads --rows {tmp_path}/files --attempts {tmp_path}/attempts --into {tmp_path}/d"
    )
    assert_rows_equal(
        read_output("a/bursts", "page_title", "burst_views"), [("Cat", 1500)]
    )
    assert_rows_equal(read_output("b/alerts", "page_title", "alert_hour"), [("Cat", 0)])
    assert_rows_equal(
        read_output("c/figures", "domain_code", "late_views"), [("en", 1500)]
    )
    assert_rows_equal(
        read_output("d/statuses", "status", "delay_seconds"), [("landed", 3600)]
    )

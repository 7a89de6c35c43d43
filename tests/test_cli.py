import json
import subprocess
import sys
from pathlib import Path

import pytest

from playmart import cli
from playmart.registry import all_queries
from tests.samples import LOG_PATHS, log_line, song_line, write_files
from tests.support import assert_rows_equal, run_sql_definition


def run(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in argv]))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "paths.json").write_text(json.dumps({"jsonpaths": LOG_PATHS}))
    log_dir = write_files(
        base_dir / "log", {"day.json": [log_line(), log_line(userId="2")]}
    )
    catalog_dir = write_files(base_dir / "catalog", {"song.json": [song_line()]})
    source_args = [
        "--log",
        log_dir,
        "--mapping",
        base_dir / "paths.json",
        "--catalog",
        catalog_dir,
    ]
    run(spark, "load", "--warehouse", base_dir / "mart", *source_args)
    return ["--warehouse", base_dir / "mart"]


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_runs_on_a_loaded_warehouse(spark, loaded, capsys, name):
    run(spark, "report", name, *loaded)
    assert capsys.readouterr().out.startswith("+-")


def test_sql_resolves_tables_by_name(spark, loaded, tmp_path):
    statement = "SELECT title, count(*) AS n FROM songplays JOIN songs USING (song_id) GROUP BY ALL"
    run(spark.newSession(), "sql", statement, *loaded, "--output", tmp_path / "out")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("Alpha", 2)])


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("check", "foreign_key|0|"),
        ("publish", "published_songplays|2|"),
        ("erase", "users|2|"),
    ],
)
def test_maintenance_commands(spark, loaded, capsys, command, shown):
    run(spark, command, *loaded)
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_commands_run_in_separate_processes(tmp_path):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": LOG_PATHS}))
    lines = [
        log_line(),
        log_line(userId="2"),
        log_line(userId="2", page="CloseAccount"),
    ]
    log_dir = write_files(tmp_path / "log", {"day.json": lines})
    catalog_dir = write_files(tmp_path / "catalog", {"song.json": [song_line()]})
    load_args = [
        "load",
        "--log",
        log_dir,
        "--mapping",
        tmp_path / "paths.json",
        "--catalog",
        catalog_dir,
    ]
    for args, expected in (
        *[(load_args, "|songplays|2|")] * 2,
        (["publish"], "|published_songplays|2|"),
        (["sql", "SELECT sum(user_id) FROM published_songplays"], "|3|"),
        (["publish"], "|published_songplays|2|"),
        (["erase"], "|songplays|1|"),
        (["reset"], "|songplay_id|bigint|0|"),
    ):
        command = [
            sys.executable,
            "-m",
            "playmart",
            *args,
            "--warehouse",
            tmp_path / "mart",
        ]
        stdout = subprocess.check_output(
            command, cwd=Path(cli.__file__).parents[1], text=True
        )
        assert expected in stdout.replace(" ", "")


def test_report_raises_for_missing_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        run(spark, "report", "top_songs", "--warehouse", tmp_path / "nowhere")


def test_query_writes_full_result(spark, small_dir, tmp_path):
    run(spark, "query", "top_songs", small_dir, "--output", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql_definition(small_dir, "top_songs"),
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)

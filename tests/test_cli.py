"""Test that the CLI runs jobs and returns exit codes and reports for a scheduler."""

from __future__ import annotations

import json

import pytest

from feedweir.cli import main
from tests.support import parse_utc


@pytest.fixture
def run(spark, test_data, tmp_path, capsys):
    def run_command(command, *options, data_dir=test_data / "sf0.001"):
        exit_code = main(
            [command, "--data-dir", str(data_dir), "--root", str(tmp_path), *options]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


def test_movie_job_reports_every_run(run):
    exit_code, runs = run("movies")
    assert (
        exit_code == 0 and len(runs) == 4 and runs["2024-01-31"]["status"] == "checked"
    )


def test_empty_listings_batch_exits_nonzero(run):
    exit_code, report = run("call-list", "--run-time", "2024-01-31T12:00")
    assert exit_code == 0 and report["rows_published"] > 0
    exit_code, report = run("call-list", "--run-time", "2024-03-01T12:00")
    assert exit_code == 1 and report["listings"]["selected"] == 0


def page(response_id, pull_id, requested_at, link=None, next_link=None):
    body = {"value": [{"UnparsedAddress": f"{response_id} Elm St"}, {"City": 7}]}
    body_text = json.dumps(
        {**body, "@odata.nextLink": next_link} if next_link else body
    )
    ids = {"response_id": response_id, "pull_id": pull_id, "page_link": link}
    return {
        **ids,
        "requested_at": parse_utc(requested_at),
        "http_status": 200,
        "body_text": body_text,
    }


def test_pull_spanning_midnight_loads_in_full_exactly_once(run, tables):
    midnight_pages = [
        page(2, 2, "29 23:59", next_link="more"),
        page(3, 2, "30 00:01", link="more"),
    ]
    data_dir = tables(
        listing_pages=[page(1, 1, "29 06:00"), *midnight_pages, page(4, 3, "31 06:00")]
    )
    for day, page_count in ((29, 1), (30, 2), (31, 1)):
        options = ("--source", "listing_pages", "--run-time", f"2024-01-{day}T12:00")
        exit_code, report = run("call-list", *options, data_dir=data_dir)
        assert (exit_code, report["rows_published"]) == (0, page_count)
        assert report["listings"]["selected"] == 2 * page_count


def test_incomplete_pull_fails_call_list_before_any_write(run, tables, tmp_path):
    data_dir = tables(
        listing_pages=[page(1, 1, "31 05:00", next_link="x"), page(2, 2, "31 06:00")]
    )
    options = (
        "call-list",
        "--source",
        "listing_pages",
        "--run-time",
        "2024-01-31T12:00",
    )
    assert run(*options, data_dir=data_dir) == (1, {"broken_pulls": {"missing": 1}})
    assert not list(tmp_path.iterdir())
    exit_code, _ = run(
        *options, "--since", "2024-01-31T05:30", "--callers-header", data_dir=data_dir
    )
    (worksheet_path,) = tmp_path.glob("worksheet/*.csv")
    assert exit_code == 0 and worksheet_path.read_text().startswith(
        '"CoListAgentDirectPhone",'
    )


def test_alerts_job_is_idempotent(run):
    first_result = run("alerts")
    assert first_result[1]["outbox"] > 0 and run("alerts") == first_result


def test_stream_table_persists_between_runs(run):
    first_result = run("stream", "callable-listings")
    assert (
        first_result[1]["rows"] > 0
        and run("stream", "callable-listings") == first_result
    )


def test_backfill_reads_external_bronze_files(spark, tmp_path, capsys):
    partition_dir = tmp_path / "bronze" / "run_date=2024-01-05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "raw.json").write_text(
        '[{"id": 1, "release_date": "2020-01-01", "vote_count": 4}]'
    )
    options = [
        "--bronze",
        str(partition_dir.parent),
        "--layout",
        "arrays",
        "--root",
        f"{tmp_path}/lake",
    ]
    assert main(["movie-backfill", *options]) == 0
    assert json.loads(capsys.readouterr().out)[0]["gold_votes"] == 4


def test_lists_query_and_writes_its_result(spark, test_data, tmp_path, capsys):
    assert main(["list"]) == 0 and "movie_discover_top" in capsys.readouterr().out
    options = ["--data-dir", str(test_data / "sf0.001"), "--out", f"{tmp_path}/top"]
    assert main(["query", "movie_discover_top", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 60


def test_fetch_requires_token(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("FEED_TOKEN", raising=False)
    options = ["--url", "https://feed.example", "--token-variable", "FEED_TOKEN"]
    with pytest.raises(SystemExit, match="FEED_TOKEN"):
        main(["fetch-movies", "--data-dir", str(tmp_path), *options])

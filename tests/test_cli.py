import pytest

from filmlake import cli
from filmlake.sources.service import RequestFailed
from filmlake.sources.versions import read_published


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_report(run, spark, small_catalog, tmp_path):
    question_args = ["--question", "rank_directors", "--best-first"]
    stdout = run(
        "report", "--catalog", small_catalog.path, "--output", tmp_path, *question_args
    )
    assert stdout.index("Fen") < stdout.index("Gil")
    assert read_published(spark, str(tmp_path / "rank_directors")).count() == 2


def test_query(run, small_catalog):
    assert "Drama" in run("query", "top_genres", "--data", small_catalog.path)


def test_watch_crawl_processes_available_data_and_exits(run, small_landing, tmp_path):
    assert "Zephyr" in run(
        "watch-crawl",
        "movies",
        "--responses",
        f"{small_landing.path}*",
        "--output",
        tmp_path,
    )


def test_invalid_argument_exits_with_error_message(run, small_catalog, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("search", "--catalog", small_catalog.path, "--keyword", "two words")
    assert exc_info.value.code == 2 and "single word" in capsys.readouterr().err


def refuse_key(path: str, page: int) -> str:
    raise RequestFailed("HTTP 401")


def test_crawl_exits_with_cause_when_all_requests_fail(
    run, monkeypatch, capsys, tmp_path
):
    monkeypatch.setattr(cli, "HttpTransport", lambda *_: refuse_key)
    # The URL is a dummy value.
    with pytest.raises(SystemExit) as exc_info:
        run(
            "crawl",
            "--base-url",
            "https://films.example",
            "--output",
            tmp_path,
            "--concurrency",
            1,
        )
    assert exc_info.value.code == 2 and "HTTP 401" in capsys.readouterr().err


def test_secrets_are_read_from_environment(monkeypatch):
    # The API key is a dummy value.
    monkeypatch.setenv("SERVICE_KEY", "made-up-key")
    options = cli.build_parser().parse_args(
        ["crawl", "--output", "out", "--header", "Api-Key=SERVICE_KEY"]
    )
    assert options.header == [("Api-Key", "made-up-key")]

from __future__ import annotations

import pytest

from tests.awkward_data import write_table
from tests.support import T0, make_event_rows, at, rows_of
from tidewatch import cli
from tidewatch.jobs.incremental import HotItemBoard
from tidewatch.sources.tables import ACCESS_LOG_LINES, LOGIN_EVENTS, ORDER_EVENTS
from tidewatch.streaming.job import StreamJob

MINUTE_WINDOW_ARGS = "--size=1 minute", "--slide=1 minute"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on small synthetic inputs and returns an output table reader."""
    events = [(7, "pv"), (8, "buy"), (8, "buy"), (9, "buy")]
    lines = "".join(f"1,{item},1,{behavior},{T0}\n" for item, behavior in events)
    (tmp_path / "behavior.csv").write_text(lines + "broken\n")
    (tmp_path / "access.log").write_text(
        "10.0.0.1 - - 26/11/2017:12:00:00 +0000 GET /a\nbroken\n"
    )
    write_table(
        tmp_path,
        LOGIN_EVENTS,
        make_event_rows(
            [(1, "a", "fail", 0), (1, "b", "fail", 20), (1, "c", "success", 21)]
        ),
    )
    write_table(
        tmp_path,
        ORDER_EVENTS,
        make_event_rows(
            [(1, "create", 0), (1, "pay", 59), (2, "create", 0), (2, "pay", 60)]
        ),
    )

    def run_command(command, source, *options, output="out"):
        cli.main([command, str(tmp_path / source), str(tmp_path / output), *options])
        return lambda table, *columns: rows_of(
            spark.read.parquet(str(tmp_path / output / table)), *columns
        )

    return run_command


def test_hot_items_rerun_overwrites_output(run):
    run("hot-items", "behavior.csv")
    read_table = run(
        "hot-items", "behavior.csv", "--behavior=buy", "--top=1", *MINUTE_WINDOW_ARGS
    )
    assert read_table("rankings") == [(at(60), 1, 8, 2)]
    assert read_table("quarantine", "line", "reason") == [("broken", "short")]


def test_hot_traffic_by_url(run):
    assert run("hot-traffic", "access.log", "--key=url", *MINUTE_WINDOW_ARGS)(
        "rankings", "url", "cnt"
    ) == [("/a", 1)]


@pytest.mark.parametrize(
    ("command", "source", "result"),
    [
        ("hot-items", "behavior.csv", "rankings"),
        ("hot-traffic", "access.log", "rankings"),
        ("parse-behavior", "behavior.csv", "events"),
        ("parse-access-log", "access.log", "requests"),
    ],
)
def test_strict_mode_fails_on_malformed_input_and_preserves_previous_output(
    run, tmp_path, command, source, result
):
    run(command, source)
    files = sorted(tmp_path.glob(f"out/{result}/**/*.parquet"))
    with pytest.raises(ValueError, match=r"malformed line \(short\): broken"):
        run(command, source, "--strict")
    assert files and sorted(tmp_path.glob(f"out/{result}/**/*.parquet")) == files


def test_parse_access_log_with_noon_as_midnight(run):
    assert run("parse-access-log", "access.log", "--noon-as-midnight")(
        "requests", "ts"
    ) == [(at(-3_600),)]


@pytest.mark.parametrize(
    ("command", "name"),
    [(["hot-traffic"], "rankings"), (["watch-traffic", "--run=finish"], "reports")],
)
def test_traffic_rankings_with_noon_as_midnight(run, command, name):
    read_table = run(
        command[0],
        "access.log",
        "--noon-as-midnight",
        *MINUTE_WINDOW_ARGS,
        *command[1:],
    )
    assert read_table(name, "window_end") == [(at(-3_540),)]


def test_guard_access_log_quarantines_invalid_lines_and_is_idempotent(run, tmp_path):
    lines = [
        f"a - - {at(second):%d/%m/%Y:%H:%M:%S} +0000 GET /"
        for second in (0, 6, 1, 1, 5, 9_000)
    ]
    write_table(
        tmp_path, ACCESS_LOG_LINES, list(enumerate([*lines[:2], "broken", *lines[2:]]))
    )
    for _ in range(2):
        read_table = run(
            "guard-access-log",
            "access_log_lines.parquet",
            "--followers=3",
            "--delay=5 seconds",
        )
    assert read_table("quarantine", "line_no", "reason", "n_behind") == [
        (1, "ahead", 2),
        (2, "short", None),
    ]
    assert read_table("lines") == [(0, lines[0]), *enumerate(lines[2:], 3)]


@pytest.mark.parametrize(
    "command", [["login-bursts"], ["watch-login-bursts", "--run=finish"]]
)
def test_login_burst_options(run, command):
    read_table = run(
        command[0],
        "login_events.parquet",
        "--horizon=30 seconds",
        "--event-type=fail",
        *command[1:],
    )
    assert read_table("alerts", "seq", "cnt") == [(0, 2)]


@pytest.mark.parametrize(
    ("command", "name"),
    [
        (["login-failures"], "matches"),
        (["watch-login-failures", "--run=finish"], "alerts"),
    ],
)
def test_login_failure_options(run, command, name):
    read_table = run(
        command[0],
        "login_events.parquet",
        "--repeats=1",
        "--within=21 seconds",
        *command[1:],
    )
    assert read_table(name, "first_ip", "second_ip") == [("a", "b")]


@pytest.mark.parametrize(
    "command", [["order-timeouts"], ["watch-orders", "--run=finish", "--batch-limit=1"]]
)
def test_order_timeout_options(run, command):
    read_table = run(
        command[0], "order_events.parquet", "--within=1 minute", *command[1:]
    )
    assert read_table("successes", "order_id") == [(1,)]
    assert read_table("timeouts", "order_id", "deadline") == [(2, at(60))]


def test_console_sink_prints_deadlines_and_lag_and_still_persists_timeouts(run, capsys):
    options = "--within=1 minute", "--run=finish", "--sink=console", "--lag-report"
    assert run("watch-orders", "order_events.parquet", *options)(
        "timeouts", "order_id", "deadline"
    ) == [(2, at(60))]
    stdout = capsys.readouterr().out
    assert (
        "OrderResult(1,success)\nOrderResult(2,timeout) at 2017-11-26 01:01:00.0\n"
        in stdout
    )
    assert "watermark_lag_ms" in stdout


def test_watch_items_reads_text_files_without_a_topic(spark, run, tmp_path):
    options = (
        f"--files={tmp_path / 'behavior.csv'}",
        "--run=finish",
        "--keep-rankings",
        *MINUTE_WINDOW_ARGS,
    )
    cli.main(["watch-items", str(tmp_path / "out"), *options])
    assert rows_of(StreamJob(spark, str(tmp_path / "out")).output("rankings")) == [
        (at(60), 1, 7, 1)
    ]


def test_watch_items_consumes_files_published_to_a_topic(run):
    run("publish", "behavior.csv", "--topic=clicks", output="broker")
    read_table = run(
        "watch-items", "broker", "--topic=clicks", "--run=finish", *MINUTE_WINDOW_ARGS
    )
    [(report,)] = read_table("reports", "report")
    assert "No1:  商品ID=7  浏览量=1" in report
    assert len(read_table("raw_lines")) == 5


def test_refresh_board_writes_item_rankings(spark, run, tmp_path):
    run("refresh-board", "behavior.csv")
    assert rows_of(HotItemBoard(spark, str(tmp_path / "out")).read())[0] == (
        at(300),
        1,
        7,
        1,
    )


def test_runs_query_by_name(spark, run, tmp_path):
    cli.main(
        [
            "query",
            "order_payment_match",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(
        spark.read.parquet(str(tmp_path / "out" / "order_payment_match")),
        "wait_seconds",
    ) == [(59,), (60,)]


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        *(
            (f"watch-{name}", 1)
            for name in ("traffic", "carts", "sessions", "visitors", "client-rates")
        ),
        *(
            (name, 1)
            for name in (
                "dedup-logins",
                "archive-topic",
                "keep-board",
                "keep-order-states",
            )
        ),
        ("watch-alerts", 2),
        ("watch-login-traffic", 2),
    ],
)
def test_other_streaming_commands_start_a_job_with_default_interval(
    spark, tmp_path, monkeypatch, command, inputs
):
    intervals = []
    monkeypatch.setattr(
        StreamJob, "follow", lambda job, interval: intervals.append(interval)
    )
    (tmp_path / "in").mkdir()
    cli.main([command, *[str(tmp_path / "in")] * inputs, str(tmp_path / "out")])
    assert intervals == ["5 seconds"]


@pytest.mark.parametrize("option", ["--size=soon", "--top=0", "--format=xml"])
def test_rejects_invalid_options_before_spark_starts(option):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["hot-items", "in", "out", option])

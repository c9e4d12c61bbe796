from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, make_df, rows_of, settings, make_lines_df
from tidewatch import session
from tidewatch.sources import lines, topics
from tidewatch.sources.folders import Folder
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.sources.outputs import store, write_partitioned_by_day, write_by_route
from tidewatch.sources.tables import BEHAVIOR_TOPIC, ORDER_EVENTS

# The malformed lines in this file are synthetic test data.


def test_behavior_lines_are_parsed_or_rejected_with_reason(spark):
    raw_lines = [
        "1,10,100,pv,1511658000,extra",
        "1,10,100,pv",
        "x,10,100,pv,1",
        "",
        None,
        "1,10,100,,0",
    ]
    parsed_df = lines.parse_behavior(make_lines_df(spark, raw_lines))
    assert rows_of(lines.valid(parsed_df)) == [(0, 1, 10, 100, "pv", at(0))]
    reasons = ["short", "id", "empty", "empty", "time"]
    assert rows_of(lines.malformed(parsed_df)) == list(
        zip(range(1, 6), raw_lines[1:], reasons)
    )


def test_strict_mode_error_includes_malformed_line(spark):
    parsed_df = lines.parse_behavior(
        make_lines_df(spark, ["1,10,100,pv,1511658000", "1,ten,100,buy,1511658000"])
    )
    with pytest.raises(PySparkException, match=r"malformed line \(id\): 1,ten,100"):
        lines.valid(parsed_df, strict=True).filter(F.col("behavior") == "pv").count()


def test_access_log_parser_reads_user_from_second_field_and_ignores_timezone(spark):
    parsed_df = lines.parse_access_log(
        make_lines_df(spark, ["10.0.0.3 ann bob 17/05/2015:13:05:03 +0800 GET /a 200"])
    )
    assert rows_of(lines.valid(parsed_df), "ip", "user_id", "ts", "method", "url") == [
        ("10.0.0.3", "ann", datetime(2015, 5, 17, 13, 5, 3), "GET", "/a")
    ]


@pytest.mark.parametrize(
    ("noon_as_midnight", "hours"), [(False, [0, 12, 13]), (True, [0, 0, 13])]
)
def test_noon_as_midnight_controls_parsing_of_hour_twelve(
    spark, noon_as_midnight, hours
):
    raw_lines = [
        f"a - - 17/05/2015:{hour}:05:03 +0000 GET /" for hour in ("00", "12", "13")
    ]
    parsed_df = lines.parse_access_log(
        make_lines_df(spark, raw_lines), noon_as_midnight
    )
    assert [ts.hour for _, ts in rows_of(parsed_df, "line_no", "ts")] == hours


def test_read_text_preserves_lines_and_adds_source_file(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(" é ,\r\n\nlast".encode())
    rows = lines.read_text(spark, str(tmp_path)).collect()
    assert [row.line for row in rows] == [" é ,", "", "last"]
    assert all(row.file.endswith("/a.log") for row in rows)


def test_schema_validation_reports_all_mismatches(spark):
    df = make_df(spark, [], "seq BIGINT, order_id STRING, event_type STRING, extra INT")
    with pytest.raises(
        ValueError,
        match="order_id should be bigint but is string; event_time .* is missing",
    ):
        ORDER_EVENTS.check(df)


def test_folder_topics_are_isolated_and_preserve_payloads(spark, tmp_path):
    topics.open_topic(str(tmp_path), "other").publish(make_lines_df(spark, ["x"]))
    topic = topics.open_topic(str(tmp_path), "clicks")
    topic.publish(make_lines_df(spark, [" É\n", "", None, ""]))
    assert rows_of(topic.read(spark), "topic", "record_key", "payload") == [
        ("clicks", None, payload) for payload in ("", "", " É\n")
    ]


def test_published_records_have_unique_shard_offset_pairs(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path / "new"))
    for _ in range(2):
        topic.publish(make_lines_df(spark, ["same", None, "same"]).coalesce(1))
    assert rows_of(topic.read(spark), "shard", "record_offset") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_kafka_options():
    topic = topics.open_topic(
        "kafka://one:9092,two:9092", "clicks", {"kafka.group.id": "shop"}
    )
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "shop",
    }
    assert topic.read_options(batch_limit=500) == {
        **topic.write_options(),
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_converts_records_from_and_to_kafka_schema(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    records_df = topics.from_kafka(
        make_df(spark, [(None, "1,é".encode(), "clicks", 2, 2**40, at(5))], schema)
    )
    BEHAVIOR_TOPIC.check(records_df)
    assert rows_of(topics.records_to_lines(records_df)) == [(2, 2**40, "1,é")]
    assert topics.to_kafka(records_df).first().asDict() == {
        "topic": "clicks",
        "key": None,
        "value": "1,é",
    }


def test_write_by_route_writes_matching_rows_to_each_output(spark, tmp_path):
    routes = {"low": F.col("id") < 2, "high": F.col("id") > 2, "none": F.col("id") > 9}
    write_by_route(spark.range(4), str(tmp_path), routes)
    rows_by_route = {
        name: rows_of(spark.read.parquet(str(tmp_path / name))) for name in routes
    }
    assert rows_by_route == {"low": [(0,), (1,)], "high": [(3,)], "none": []}


def test_overwrite_replaces_all_partitions_of_target_table_only(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_partitioned_by_day(
        make_df(spark, [(at(0),), (at(86_400),)], "ts TIMESTAMP"),
        str(tmp_path),
        "events",
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        stored_df = write_partitioned_by_day(
            make_df(spark, [(at(1),)], "ts TIMESTAMP"), str(tmp_path), "events"
        )
    assert rows_of(stored_df) == [(at(1),)]
    assert [
        partition_dir.name for partition_dir in (tmp_path / "events").glob("day=*")
    ] == ["day=2017-11-26"]
    assert (tmp_path / "notes.txt").read_text() == "keep"


class TestKeyedTable:
    SCHEMA = "id BIGINT, value STRING"

    def table(self, spark, tmp_path, **options):
        return KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"], **options)

    def test_reads_latest_row_per_key_across_compactions(self, spark, tmp_path):
        table = self.table(spark, tmp_path, fan_in=2)
        expected = {}
        assert rows_of(table.read()) == []
        for index, updates in enumerate(
            [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}, {3: "e"}, {4: "f"}]
        ):
            table.upsert(
                make_df(spark, updates.items(), self.SCHEMA), f"change-{index}"
            )
            expected.update(updates)
            assert rows_of(table.read()) == sorted(expected.items())
        active_dirs = {
            folder.name
            for folder in tmp_path.glob("0*")
            if str(folder) not in table.superseded()
        }
        assert active_dirs == {
            "000000001.000000004.compacted",
            "000000005.000000006.compacted",
        }

    def test_upsert_is_idempotent_per_change_id(self, spark, tmp_path):
        for value, change_id in [("a", "first"), ("b", "second"), ("a", "first")]:
            self.table(spark, tmp_path).upsert(
                make_df(spark, [(1, value)], self.SCHEMA), change_id
            )
        assert rows_of(self.table(spark, tmp_path).read()) == [(1, "b")]

    def test_read_ignores_uncommitted_writes(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        table.upsert(make_df(spark, [(1, "a")], self.SCHEMA), "first")
        store(
            make_df(spark, [(1, "half"), (9, "written")], self.SCHEMA),
            str(tmp_path),
            "000000002.000000002.second",
        )
        assert rows_of(table.read()) == [(1, "a")]
        table.upsert(make_df(spark, [(1, "b")], self.SCHEMA), "second")
        assert rows_of(table.read()) == [(1, "b")]

    @pytest.mark.parametrize("change", ["compacted", "../elsewhere", "day=1", ""])
    def test_upsert_rejects_invalid_change_id(self, spark, tmp_path, change):
        with pytest.raises(ValueError, match="name of a change"):
            self.table(spark, tmp_path).upsert(make_df(spark, [], self.SCHEMA), change)


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            folders = {session.scratch_folder(spark, "work") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(f"{tmp_path}/work-") and Folder(spark, folder).exists()
        for folder in folders
    )


def test_iteration_tables_and_temporary_scopes_delete_only_their_own_stale_tables(
    spark,
):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    retained_df = session.materialize(spark.range(3))
    iteration_table = session.IterationTable()
    with session.temporary_tables():
        temp_df = session.materialize(retained_df)
    first_df = iteration_table.replace(retained_df)
    second_df = iteration_table.replace(first_df)
    assert list(map(exists, (retained_df, temp_df, first_df, second_df))) == [
        True,
        False,
        False,
        True,
    ]
    assert second_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "work")

"""Test table and report publishing, and the staging workspace."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tallyshed import workspace
from tallyshed.sinks.json_shapes import to_json_tuple, json_lines, json_long_array
from tests.compare import (
    get_max_partition_fraction,
    read_report_bytes,
    collect_sorted_rows,
)
from tests.samples import make_df

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


def test_failed_run_publishes_no_tables(spark, store):
    with store.publishing(run=1) as draft:
        draft.write(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).select(raise_error("made up").cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"), store.publishing(run=2) as draft:
        draft.write(replace={"a": spark.range(2), "b": failing_df})

    version = store.current()
    assert (version.number, version.facts, version.table("a").count()) == (
        1,
        {"run": 1},
        1,
    )


def test_replace_overwrites_schema_and_retains_earlier_versions(spark, store):
    for df in (spark.range(2), make_df(spark, KEY_AMOUNT_SCHEMA, [("a", 1)])):
        with store.publishing() as draft:
            draft.write(replace={"t": df})
    assert collect_sorted_rows(store.version(1).table("t")) == [(0,), (1,)]
    assert collect_sorted_rows(store.current().table("t")) == [("a", 1)]


def test_append_matches_columns_by_name_fills_defaults_and_keeps_existing_files(
    spark, store
):
    with store.publishing() as draft:
        draft.create("t", KEY_AMOUNT_SCHEMA, defaults={"amount": 0})
        draft.write(
            append={"t": make_df(spark, "amount bigint, key string", [(1, "a")])}
        )
    initial_files = set(store.current().table("t").inputFiles())
    with store.publishing() as draft:
        draft.create("t", "ignored string")
        draft.write(
            append={"t": make_df(spark, "key string, extra string", [("a", "x")])}
        )

    assert collect_sorted_rows(store.current().table("t")) == [("a", 0), ("a", 1)]
    assert initial_files < set(store.current().table("t").inputFiles())
    with pytest.raises(
        ValueError, match="lack the columns key"
    ), store.publishing() as draft:
        draft.write(append={"t": spark.range(1)})


def test_upserts_replace_and_delete_by_key_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallyshed.sinks.store.MOST_UPSERTS", 3)
    batches = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("a", 2, False), ("b", 0, True)],
        [(None, None, False), ("c", 3, False)],
        [(None, 4, False), ("b", 4, False), ("a", 0, True)],
    ]
    latest_by_key = {}
    for batch in batches:
        with store.publishing() as draft:
            draft.create("t", KEY_AMOUNT_SCHEMA, key=["key"])
            draft.write(
                upsert={
                    "t": make_df(spark, f"{KEY_AMOUNT_SCHEMA}, deleted boolean", batch)
                }
            )
        latest_by_key |= {key: (amount, deleted) for key, amount, deleted in batch}
        expected = [
            (key, amount)
            for key, (amount, deleted) in latest_by_key.items()
            if not deleted
        ]
        assert sorted(
            collect_sorted_rows(store.current().table("t")), key=str
        ) == sorted(expected, key=str)
    assert len(store.current().tables["t"]["upserts"]) == 1


def test_current_returns_latest_version(store):
    for version_number in range(20):
        assert store.current().number == version_number
        with store.publishing():
            pass


def test_second_commit_fails_with_concurrent_writers(store):
    with pytest.raises(FileExistsError), store.publishing(writer="slow"):
        with store.publishing(writer="quick"):
            pass
    assert store.current().facts == {"writer": "quick"}


def test_json_preserves_nulls_types_and_special_characters(spark):
    schema = "a string, b bigint, c double, d boolean"
    rows = [('[я "x",\n\\]', 2**62 + 1, 1e-7, True), ("", 0, 5.0, False), (None,) * 4]
    df = make_df(spark, schema, rows)
    object_lines = [row.value for row in json_lines(df).collect()]
    tuple_lines = [
        row.value for row in json_lines(df, to_json_tuple(*"abcd")).collect()
    ]

    assert [json.loads(line) for line in object_lines] == [
        dict(zip("abcd", row)) for row in rows
    ]
    assert repr([tuple(json.loads(line)) for line in tuple_lines]) == repr(rows)
    assert "я" in object_lines[0] and "я" in tuple_lines[0]


@pytest.mark.parametrize("size", [0, 3, 25_000])
def test_ranking_of_any_size_serializes_to_single_json_array(
    spark, store, no_broadcasts, size
):
    lines_df = json_long_array(
        spark.range(size).selectExpr("id + 1 AS rank_no", "id").repartition(5)
    )
    with store.publishing() as draft:
        draft.write(reports={"r": lines_df})
    assert json.loads(read_report_bytes(store.current(), "r")) == [
        {"id": n} for n in range(size)
    ]
    assert size < 1000 or get_max_partition_fraction(lines_df) < 0.3


def test_materialize_uses_checkpoint_dir_and_temporary_stages_are_removed(spark):
    def get_stage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    retained_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.temporary_stages(spark):
        actions = [
            lambda: get_stage_dir(workspace.materialize(retained_df, "brief"))
        ] * 2
        temp_dirs = workspace.run_concurrently(spark, actions)

    assert get_stage_dir(retained_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert retained_df.count() == 3 and not any(
        temp_dir.exists() for temp_dir in temp_dirs
    )


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_dir(spark)


def test_local_session_without_shared_dir_falls_back_to_temp_dir(
    spark, monkeypatch, tmp_path
):
    checkpoint_dirs = [None]
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert workspace.materialize(spark.range(3), "local").count() == 3
    assert [workspace.get_shared_dir(spark)] == [
        str(path) for path in tmp_path.iterdir()
    ]

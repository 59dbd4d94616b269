"""Tests for versioned result folders and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import ResultFolder
from shelfcast.functions.calendar import month_label
from shelfcast.session import new_scratch_dir, run_concurrently, get_shared_dir
from shelfcast.streaming import tables
from tests.builders import collect_column, day, table
from tests.faults import stopped


@pytest.fixture
def results(spark, tmp_path):
    return ResultFolder(spark, str(tmp_path))


@pytest.fixture
def amounts(spark):
    def build(amount_by_day):
        return table(
            spark,
            "date date, n bigint",
            [(day(d), n) for d, n in amount_by_day.items()],
        )

    return build


def test_publish_is_atomic_across_tables(results, amounts):
    first_snapshot = results.publish({"a": amounts({1: 1}), "b": amounts({1: 1})})
    with stopped("before"):
        results.publish({"a": amounts({1: 2}), "b": amounts({1: 2})})
    assert [collect_column(results.read(name), "n") for name in "ab"] == [[1], [1]]

    results.publish({"a": amounts({1: 3})})
    assert [collect_column(results.read(name), "n") for name in "ab"] == [[3], [1]]
    assert collect_column(first_snapshot.read("a"), "n") == [1]


def test_month_partition_is_compacted_only_at_threshold(results, amounts, monkeypatch):
    monkeypatch.setattr(tables, "CROWDED", 3)
    totals = tables.AggregateTable("t", ["date"], partition=month_label, read_back=True)

    def merge(amount_by_day):
        with results.update() as txn:
            return totals.add(txn, amounts(amount_by_day)).partitions

    assert merge({1: 1, 40: 2, 41: 3, None: 4}) == ["2017-01", "2017-02", "undated"]
    january_paths = results.current().paths("t", ["2017-01"])
    february_paths = results.current().paths("t", ["2017-02"])
    assert merge({40: 10, 70: 20}) == ["2017-02", "2017-03"]
    assert merge({}) == []
    assert collect_column(totals.read(results.current()), "n") == [1, 12, 3, 20, 4]
    assert set(february_paths) < set(results.current().paths("t"))

    merge({41: 100})
    assert collect_column(totals.read(results.current()), "n") == [1, 12, 103, 20, 4]
    assert len(results.current().paths("t", ["2017-02"])) == 1
    assert results.current().paths("t", ["2017-01"]) == january_paths
    assert set(february_paths) <= set(results.unused())
    for path in results.current().paths("t"):
        assert not path.startswith(tuple(results.unused()))


@pytest.mark.parametrize(
    ("appended", "expected"),
    [
        (tables.AppendTable("t", read_back=True), [0, 0, 1, 1, 2, 2, 3, 3]),
        (tables.AggregateTable("t", ["date"], read_back=True), [0, 1, 2, 3, 6]),
        (tables.UpsertTable("t", ["date"], "n > 0", read_back=True), [1, 2, 3]),
    ],
    ids=["log", "totals", "latest"],
)
def test_compaction_preserves_results(
    results, amounts, monkeypatch, appended, expected
):
    monkeypatch.setattr(tables, "CROWDED", 3)
    path_counts = []
    for batch_id in range(4):
        with results.update(batch_id) as txn:
            appended.add(txn, amounts({1: 3 - batch_id, 10 + batch_id: batch_id}))
        path_counts.append(len(results.current().paths("t")))
    assert path_counts == [1, 2, 1, 2]
    assert "/t/batch-3-" in results.current().paths("t")[-1]
    assert collect_column(appended.read(results.current()), "n", "n") == expected


def test_unreferenced_directories_are_listed_but_not_deleted(
    results, amounts, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    (replaced_path,) = results.publish({"a": amounts({1: 1})}).paths("a")
    results.publish({"a": amounts({1: 2})})
    assert results.unused() == [replaced_path]
    assert Path(replaced_path).exists() and (tmp_path / "notes.txt").exists()


def test_conflicting_commit_fails_without_overwriting(results, amounts):
    with pytest.raises(FileExistsError), results.update() as stale_txn:
        stale_txn.replace("a", amounts({1: 1}))
        results.publish({"a": amounts({1: 2})})
    assert collect_column(results.read("a"), "n") == [2]


def test_unknown_table_error_includes_table_name(results):
    with pytest.raises(FileNotFoundError, match="'absent'"):
        results.read("absent")


def test_stream_cannot_resume_when_checkpoint_is_missing(results, amounts):
    with results.update(batch_id=4) as txn:
        txn.replace("a", amounts({1: 1}))
    with pytest.raises(FileNotFoundError, match="_progress"):
        results.stream_progress()


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_scratch_dir_is_under_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_dir(session, "report").startswith("hdfs:///shared/report-")
    assert checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {})[0])

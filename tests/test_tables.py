from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reckonry.errors import ConcurrentWrite, ReckonryError, SchemaDrift
from reckonry.operators.groups import KeySet
from reckonry.sources.raw import RawTables
from reckonry.storage import folders
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import create_scratch_folder
from reckonry.storage.table import TableLayout, Table
from tests.builders import day, values

FIRST = day("2025-06-01")
SECOND = day("2025-06-02")
THIRD = day("2025-06-03")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from ``(id, day of June, version)`` tuples."""

    def make_df(*records):
        df = spark.sql(f"FROM VALUES {', '.join(map(str, records))} t(id, n, version)")
        return df.selectExpr("id", "make_date(2025, 6, n) AS day", "version")

    return make_df


@pytest.fixture
def by_date(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "by date"), TableLayout(("id",), "day", partitioned=True)
    )


@pytest.fixture(params=[True, False], ids=["partitioned", "flat"])
def table(spark, tmp_path, request) -> Table:
    return Table(
        spark, str(tmp_path / "a table"), TableLayout(("id",), "day", request.param)
    )


def test_replace_dates_clears_dates_without_new_rows(table, rows):
    table.overwrite(rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1)))
    table.replace_dates(rows(("d", 2, 1)), [SECOND, THIRD])
    assert values(table.read(), "id", "day") == [("a", FIRST), ("d", SECOND)]


def make_upsert_table(spark, path, precedence: str = "") -> Table:
    return Table(
        spark, str(path), TableLayout(("id",), merged_on=("id",), precedence=precedence)
    )


def test_upsert_keeps_existing_row_with_higher_precedence(spark, tmp_path, rows):
    table = make_upsert_table(spark, tmp_path, "version DESC")
    table.upsert(rows(("a", 1, 7), ("b", 1, 7), ("c", 2, 7)))
    table.upsert(rows(("a", 1, 6), ("b", 3, 8), ("d", 1, 1)))
    assert values(table.read(), "id", "version") == [
        ("a", 7),
        ("b", 8),
        ("c", 7),
        ("d", 1),
    ]


def test_replace_keys_clears_keys_without_new_rows(spark, tmp_path, rows):
    table = make_upsert_table(spark, tmp_path)
    table.overwrite(
        rows(("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("c", 1, 1), ("c", 2, 2))
    )
    table.replace_keys(
        rows(("a", 1, 9)), KeySet(rows(("a", 1, 0), ("b", 1, 0)).select("id"))
    )
    for _ in ("as written", "folded"):
        assert values(table.read(), "id", "version") == [("a", 9), ("c", 1), ("c", 2)]
        table.fold()
    assert table.read_unmerged().count() == 3


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = make_upsert_table(spark, tmp_path)
    table.upsert(spark.range(40_000, numPartitions=10).selectExpr("id", "0 AS version"))
    table.upsert(spark.range(0, 40_000, 1000).selectExpr("id", "1 AS version"))
    assert spark.read.parquet(*map(str, tmp_path.glob("*/*.parquet"))).count() == 40_040
    assert values(table.read().groupBy("version").count(), "count") == [40, 39_960]


def test_insert_new_adds_only_new_keys_without_rewriting_files(table, rows):
    table.append(rows(("old", 1, 1)))
    old_files = set(table.read().inputFiles())
    table.insert_new(rows(("old", 1, 2), ("new", 2, 1)))
    assert old_files < set(table.read().inputFiles())
    assert values(table.read(), "id", "version") == [("new", 1), ("old", 1)]


def test_failed_write_leaves_rows_and_metadata_unchanged(table, rows):
    table.overwrite(rows(("a", 1, 1)), {"position": 1})
    failing_df = rows(("b", 1, 1), ("c", 2, 0)).repartition(2)
    with pytest.raises(PySparkException):
        table.overwrite(
            failing_df.selectExpr("id", "day", "int(1 / version) version"),
            {"position": 2},
        )
    assert (values(table.read(), "id"), table.notes) == (["a"], {"position": 1})


@pytest.mark.parametrize(
    "columns", [["id", "day"], ["*", "1 extra"], ["id", "day", "'1' version"]]
)
def test_append_rejects_schema_drift(by_date, rows, columns):
    by_date.append(rows(("a", 1, 1)))
    with pytest.raises(SchemaDrift):
        by_date.append(rows(("b", 1, 1)).selectExpr(*columns))


def test_second_concurrent_writer_fails(by_date, rows, monkeypatch):
    stale_state = by_date._load_for(rows(("second", 1, 1)))
    by_date.append(rows(("first", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWrite):
        patch.setattr(by_date, "_load_for", lambda _: stale_state)
        by_date.append(rows(("second", 1, 1)))
    assert values(by_date.read(), "id") == ["first"]


def test_empty_table_keeps_schema_and_missing_table_raises(table, rows):
    with pytest.raises(ReckonryError):
        table.read()
    table.overwrite(rows(("a", 1, 1)).filter("false"))
    assert table.read().columns == ["id", "day", "version"] and table.read().isEmpty()


@pytest.mark.parametrize("is_same_run", [True, False])
def test_release_deletes_only_unreferenced_folders_from_same_run(
    by_date, rows, monkeypatch, is_same_run
):
    by_date.append(rows(("a", 1, 1)))
    by_date.append(rows(("b", 1, 1), ("c", 2, 1)))
    assert values(by_date.read(after_batch=1), "id") == ["b", "c"]
    if not is_same_run:
        monkeypatch.setattr(folders, "_made_here", set())
    by_date.fold()
    orphan_paths = by_date.release()
    assert values(by_date.read(), "id") == ["a", "b", "c"]
    assert len(orphan_paths) == (0 if is_same_run else 2) and all(
        Path(path).exists() for path in orphan_paths
    )
    assert len(list(Path(by_date.path).glob("*/day=*"))) == 2 + len(orphan_paths)


def test_compaction_rewrites_only_batches_since_last_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableLayout(("id",)))
    file_sets = []
    for offset in (0, 2):
        table.append(spark.range(offset, offset + 1), {"position": offset})
        table.append(spark.range(offset + 1, offset + 2))
        table.fold()
        file_sets.append(set(table.read().inputFiles()))
    assert file_sets[0] < file_sets[1]
    assert (values(table.read(), "id"), table.notes["position"]) == ([0, 1, 2, 3], 2)


def test_opening_tables_leaves_session_config_unchanged(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    RawTables.in_folder(session, awkward_dir)["lending_events"].count()
    assert not Lake(session, str(tmp_path))["loans_current"].exists
    assert session.conf.getAll == original_conf


def test_rename_overwrites_existing_pointer_file(spark, tmp_path):
    folder = folders.Folder(spark, str(tmp_path))
    folder.replace_text("old", "1")
    folder.replace_text("new", "2")
    folder._rename_over(folder._at("new"), folder._at("old"))
    assert (folder.read_text("old"), folder.has("new")) == ("2", False)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

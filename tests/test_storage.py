"""Tests for table caching, versioning and checkpoint locations."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shelfcast.sources.incremental import KeyedTable, count_versions
from shelfcast.sources.tables import (
    get_or_build,
    materialize,
    get_checkpoint_dir,
    create_local_dataframe,
    write_table,
)

DDL = "key int, value string"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_write_table_uses_zstd_and_dictionary_encodes_strings(spark, tmp_path):
    write_table(
        create_local_dataframe(spark, [(1, "same")] * 100, DDL).coalesce(1),
        str(tmp_path / "table"),
    )
    row_group = pq.read_metadata(next(tmp_path.glob("table/*.parquet"))).row_group(0)
    chunks = [row_group.column(index) for index in range(2)]
    assert [(chunk.compression, chunk.has_dictionary_page) for chunk in chunks] == [
        ("ZSTD", False),
        ("ZSTD", True),
    ]


@pytest.mark.parametrize("target", ["letters", "letters/draft.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "draft.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "letters" / "draft.txt").read_text() == "keep me"


def test_cached_table_is_reused_only_when_complete_and_up_to_date(spark, tmp_path):
    path = tmp_path / "table"

    def load_or_build(value: str, fingerprint: int = 1) -> tuple:
        table = get_or_build(
            spark,
            str(path),
            lambda: create_local_dataframe(spark, [(1, value)], DDL),
            fingerprint,
            ["value"],
        )
        return table.reused, *table.rows.first()

    assert load_or_build("first") == (False, "first")
    assert load_or_build("unused") == (True, "first")
    assert load_or_build("new inputs", fingerprint=2) == (False, "new inputs")
    (path / "_manifest.json").unlink()
    assert load_or_build("after a stop", fingerprint=2) == (False, "after a stop")


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DDL, ["key"], max_changes=3)
    expected = {}
    assert table.read().isEmpty()
    for step, (upserts, deletes) in enumerate(
        [([1, 2, 3], []), ([2, 4], [1]), ([1], [3]), ([], [2]), ([2], [9])]
    ):
        rows = [(key, f"step {step}") for key in upserts]
        table.upsert(
            create_local_dataframe(spark, rows, DDL),
            create_local_dataframe(spark, zip(deletes), "key int"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | dict(rows)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert (tmp_path / "snapshots" / "version=2").exists()


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DDL, ["key"])
    table.replace(create_local_dataframe(spark, [(1, "kept")], DDL))
    table.upsert(create_local_dataframe(spark, [(1, "unfinished")], DDL))
    (tmp_path / "changes" / "version=1" / "_committed").unlink()
    assert table.read().collect() == [(1, "kept")]
    table.upsert(create_local_dataframe(spark, [(2, "added")], DDL))
    assert sorted(table.read().collect()) == [(1, "kept"), (2, "added")]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 1000, 100_000])
def test_count_versions_uses_logarithmic_number_of_probes(count):
    probes = []
    assert (
        count_versions(lambda version: probes.append(version) or version < count)
        == count
    )
    assert len(probes) <= 2 * count.bit_length() + 1

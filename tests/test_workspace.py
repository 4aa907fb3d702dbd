import pytest

from ridgeline.operators.layout import spread, training_partitions
from ridgeline.sources.tables import dataset_tag, table_path
from ridgeline.sources.workspace import WorkFolderMissing, is_folder, path_exists, work_path, work_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def getCheckpointDir(self):
        return None


class _BareSession:
    """Stands in for a session that names no shared folder."""

    conf = _Conf()
    sparkContext = _Context()


def test_a_session_without_a_shared_folder_is_refused():
    with pytest.raises(WorkFolderMissing):
        work_root(_BareSession())


def test_paths_and_tags(spark, tmp_path):
    assert work_path(spark, "out", "x").startswith(work_root(spark) + "/ridgeline/")
    assert table_path("/data/tables/", "comments") == "/data/tables/comments.parquet"
    assert dataset_tag("/data/sf0.1") == dataset_tag("/data/sf0.1/") != dataset_tag("/other/sf0.1")
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "part-0").write_text("x")
    (tmp_path / "file").write_text("x")
    assert path_exists(spark, str(tmp_path / "file")) and not path_exists(spark, str(tmp_path / "missing"))
    assert is_folder(spark, str(tmp_path / "folder")) and not is_folder(spark, str(tmp_path / "file"))


def test_layout_helpers(spark):
    many = spark.range(0, 1000, numPartitions=12)
    assert training_partitions(many, 1000, rows_per_partition=300).rdd.getNumPartitions() == 4
    assert training_partitions(many, 10**9).rdd.getNumPartitions() == 12
    one = spark.range(0, 100, numPartitions=1)
    assert spread(one, 4).rdd.getNumPartitions() == 4 and spread(many, 4).rdd.getNumPartitions() == 12
    assert sorted(r.id for r in spread(one, 4).collect()) == list(range(100))

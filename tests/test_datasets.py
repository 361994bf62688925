"""Tests that reports and exports are replaced atomically, without deleting files from other runs."""

import pytest
from pyspark.errors import AnalysisException

from starledger.sources.datasets import VersionedDataset, write_dataset


def test_new_version_supersedes_previous_versions_without_deleting_files(
    spark, tmp_path
):
    report = VersionedDataset(spark, str(tmp_path), "report")
    versions = []
    paths = []
    for row_count in (1, 2, 3):
        versions.append(
            write_dataset(spark.range(0, row_count, 1, 1), str(tmp_path), "report")
        )
        paths.append(report.path())
    assert report.read().count() == 3
    assert [version.count() for version in versions] == [1, 2, 3]
    assert report.superseded_folders() == paths[:1]
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "report"))


def test_interrupted_write_is_not_published(spark, tmp_path):
    def write_then_fail(path):
        spark.range(0, 5, 1, 1).write.parquet(path)
        raise InterruptedError

    report = VersionedDataset(spark, str(tmp_path), "report")
    with pytest.raises(FileNotFoundError):
        report.path()
    assert report.superseded_folders() == []
    write_dataset(spark.range(0, 1, 1, 1), str(tmp_path), "report")
    with pytest.raises(InterruptedError):
        report.publish(write_then_fail)
    assert report.read().count() == 1
    assert (
        len(report.superseded_folders()) == 1
        and report.path() not in report.superseded_folders()
    )

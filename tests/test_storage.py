"""Folders: which overwrites are refused, and where local sessions keep their work."""

from __future__ import annotations

import pytest

from quillmap.sources import papers, storage


def test_only_rows_of_the_target_itself_cannot_replace_it(spark, tmp_path):
    inner, outer = str(tmp_path / "papers"), str(tmp_path / "backup" / str(tmp_path)[1:] / "papers")
    for path in (inner, outer):
        papers.write_records(spark.range(3), path)
    papers.write_records(spark.read.parquet(outer), inner, mode="overwrite")
    assert spark.read.parquet(inner).count() == 3
    for path in (inner, f"file:{inner}", f"{inner}/"):
        with pytest.raises(ValueError, match="replace"):
            papers.write_records(spark.read.parquet(inner), path, mode="overwrite")


def test_a_local_session_without_a_setting_gets_one_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    assert storage.shared_folder(spark) == storage.shared_folder(spark)

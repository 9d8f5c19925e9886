from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from lakehaul.errors import LakehaulError
from lakehaul.scratch import get_checkpoint_dir
from lakehaul.storage import Storage


@pytest.fixture
def storage(spark, tmp_path) -> Storage:
    return Storage(spark, str(tmp_path))


def test_create_once_succeeds_for_exactly_one_concurrent_writer(storage):
    path = f"{storage.root}/log/1.json"
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda writer_id: storage.create_once(path, f"writer {writer_id}"),
                range(16),
            )
        )
    assert sum(created) == 1
    assert storage.read_text(path) == f"writer {created.index(True)}"
    assert storage.names(f"{storage.root}/log") == ["1.json"]


def test_storage_cannot_discard_or_record_paths_it_does_not_own(storage, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    assert not storage.discard(f"{storage.root}/theirs")
    assert not storage.discard(storage.root)
    with pytest.raises(ValueError):
        storage.record_written(storage.root, ["theirs"])
    assert (tmp_path / "theirs").exists()


def test_rejects_root_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError):
        Storage(spark, f"{tmp_path}/lake[1]")


def test_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(LakehaulError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

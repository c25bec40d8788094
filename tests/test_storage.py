from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from wardline.storage import materialize, scratch_scope, get_shared_folder


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3), "lasting")
    with scratch_scope():
        file = Path(
            urlparse(materialize(spark.range(5), "passing").inputFiles()[0]).path
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert outer_scope_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))

"""Where intermediate tables may go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from slotscope.session import intermediate_tables, materialize, shared_folder
from slotscope.sources.versions import matching_paths


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_intermediate_tables_go_when_their_block_ends(spark, tmp_path):
    kept = materialize(spark.range(3), "kept-table")
    with pytest.raises(ZeroDivisionError), intermediate_tables(spark):
        stored = materialize(spark.range(5), "passing-table")
        with intermediate_tables(spark):
            materialize(spark.range(5), "passing-table").write.parquet(str(tmp_path / "result"))
        assert stored.count() == 5
        raise ZeroDivisionError
    assert matching_paths(spark, f"{shared_folder(spark)}/slotscope/passing-table-*") == []
    assert kept.count() == 3 and spark.read.parquet(str(tmp_path / "result")).count() == 5

import os

import pytest

from speechframe.schemas import FRAME_SCORES
from speechframe.session import checkpoint_dir, output_path
from speechframe.sources.tables import SchemaMismatch, read_table


def test_checkpoint_folder_and_fresh_outputs(spark):
    base = checkpoint_dir(spark)
    assert base
    a, b = output_path(spark, None, "x"), output_path(spark, None, "x")
    assert a != b and a.startswith(base.rstrip("/"))
    assert output_path(spark, "/given/path", "x") == "/given/path"


def test_read_table_checks_declared_schema(spark, sf001, tmp_path):
    df = read_table(spark, sf001, "frame_scores")
    assert [f.name for f in df.schema.fields] == [f.name for f in FRAME_SCORES.fields]
    bad = tmp_path / "frame_scores.parquet"
    spark.createDataFrame([("r", "1", 0.5)], "recording_id string, frame_idx string, prob double").write.parquet(str(bad))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "frame_scores")
    assert os.path.isdir(bad)

"""Tests that the lineage of the training data is truncated before it reaches training tasks."""

from pathlib import Path
from urllib.parse import urlparse

from modelyard.models.training import training_set


def test_training_set_truncates_lineage_and_cleans_up_checkpoint(spark, capsys):
    df = spark.range(100).selectExpr(
        "id", "array(double(id)) AS features", "id AS label", "'train' AS role"
    )
    with training_set(df, "id", 1) as data:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        paths_before_cleanup = set(checkpoint_dir.iterdir())
        data.rows.explain()
        assert [row.label for row in data.rows.collect()] == list(range(100))
    assert "Exchange" not in capsys.readouterr().out
    assert len(paths_before_cleanup - set(checkpoint_dir.iterdir())) == 1

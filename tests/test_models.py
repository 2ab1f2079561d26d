import datetime as dt

import pytest
from salesforge.plans import reports


def test_classifier_beats_majority_on_held_out_rows(spark, data_dir):
    metrics = dict((r.metric, r.value) for r in reports.high_volume_classifier(spark, data_dir).collect())
    assert metrics["test_rows"] > 0 and metrics["train_rows"] > 3 * metrics["test_rows"]
    assert metrics["test_auc"] > 0.6
    assert metrics["test_accuracy"] >= metrics["majority_accuracy"]


def test_clusters_cover_every_row(spark, data_dir):
    out = reports.transaction_clusters(spark, data_dir).collect()
    assert len(out) == 4
    assert len({tuple(v for k, v in r.asDict().items() if k.startswith(("avg", "mean"))) for r in out}) == 4
    assert sum(r.rows for r in out) == reports.silver(spark, data_dir).count()
    assert sum(r.share_pct for r in out) == pytest.approx(100.0, abs=0.05)

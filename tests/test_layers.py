import os

import pytest
from pyspark.sql import functions as F

from salesforge.plans import layers, reports
from salesforge.sources import documents
from salesforge.sources.files import MissingLayerError


def test_run_all_layers_and_rerun(spark, small_dir, scratch_dir):
    lines = os.path.join(small_dir, "txn_csv_lines.parquet")
    store = os.path.join(small_dir, "kpi_collections.parquet")
    first = [tuple(r) for r in layers.run_all_layers(spark, lines, store, scratch_dir).output.collect()]
    again = [tuple(r) for r in layers.run_all_layers(spark, lines, store, scratch_dir).output.collect()]
    assert first == again and first
    paths = layers.LayerPaths(scratch_dir)
    bronze = spark.read.parquet(paths.bronze)
    silver = spark.read.parquet(paths.silver)
    assert silver.count() <= bronze.count()
    by_cat = {r[0]: r for r in first}
    assert sum(r[4] for r in first) == silver.count()
    assert sum(r[3] for r in first) == silver.agg(F.sum("Units_Sold")).collect()[0][0]
    store_rows = documents.read_store(spark, paths.store).groupBy("collection").count().collect()
    counts = {r["collection"]: r["count"] for r in store_rows}
    assert counts["ventas_categoria"] == len(by_cat) and counts["export_audit"] == 40
    docs = documents.read_store(spark, paths.store).filter("collection = 'ventas_categoria'").select("doc").first()[0]
    assert '"Total_Ventas":' in docs and '"Total_Ventas":"' not in docs


def test_missing_layers_are_named(spark, scratch_dir):
    with pytest.raises(MissingLayerError, match="Bronze"):
        layers.build_silver(spark, f"{scratch_dir}/nope", f"{scratch_dir}/silver")
    with pytest.raises(MissingLayerError, match="Gold"):
        layers.export_gold(spark, f"{scratch_dir}/nope", f"{scratch_dir}/a", f"{scratch_dir}/b")
    with pytest.raises(layers.StageError, match="build_bronze"):
        layers.run_all_layers(spark, f"{scratch_dir}/nope", f"{scratch_dir}/a", f"{scratch_dir}/x")


def test_export_skips_missing_dataset(spark, small_dir, scratch_dir):
    paths = layers.LayerPaths(scratch_dir)
    layers.build_silver(spark, os.path.join(small_dir, "txn_bronze.parquet"), paths.silver)
    layers.build_gold(spark, paths.silver, paths.gold)
    # Drop one Gold dataset by building the export from a copy without it.
    partial = f"{scratch_dir}/gold_partial"
    for name in ("ventas_categoria", "descuento_segmento"):
        spark.read.options(header=True).csv(f"{paths.gold}/{name}").write.options(header=True).csv(f"{partial}/{name}")
    store = os.path.join(small_dir, "kpi_collections.parquet")
    out = dict(tuple(r) for r in layers.export_gold(spark, partial, store, paths.store).output.collect())
    assert out["top_categorias"] == 5 and out["datos_completos"] == 1000


def test_silver_reports_gathered_during_write(spark, small_dir, scratch_dir):
    res = layers.build_silver(spark, os.path.join(small_dir, "txn_bronze.parquet"), f"{scratch_dir}/silver")
    audit = res.reports["cleaning_audit"].collect()[0]
    assert audit.rows_in == audit.empty_rows + audit.duplicate_rows + audit.rows_out
    lazy = reports.cleaning_audit(spark, small_dir).collect()[0]
    assert tuple(audit) == tuple(lazy)
    assert [tuple(r) for r in res.reports["null_counts"].collect()] == [
        tuple(r) for r in reports.null_counts(spark, small_dir).collect()
    ]
    assert [tuple(r) for r in res.reports["range_violations"].collect()] == [
        tuple(r) for r in reports.range_violations(spark, small_dir).collect()
    ]

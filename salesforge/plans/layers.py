"""The layer jobs: drop files -> Bronze -> Silver -> Gold -> catalog -> documents.

Each job reads what the previous one wrote, so they can run as separate
applications or in one session (``run_all_layers``).  Jobs take paths (any
Hadoop URI) and raise ``MissingLayerError`` naming a missing input.  Writes
replace their outputs, so a rerun gives the same layers.

Quality figures are gathered while data is written (``DataFrame.observe``)
or in one aggregate per report, never in one job per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesforge.functions.expressions import money_sum, pearson, round_half_up
from salesforge.operators import cleaning, kpis, quality
from salesforge.operators.export import detail_extract
from salesforge.schema import (
    GOLD_CATEGORY,
    GOLD_CATEGORY_SCHEMA,
    GOLD_DETAIL,
    GOLD_SEGMENT,
    GOLD_SEGMENT_SCHEMA,
    GOLD_TOP,
    GOLD_TOP_SCHEMA,
    RANGE_RULES,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SPEND,
    UNITS,
)
from salesforge.sources import catalog, documents, drops
from salesforge.sources.files import (
    MissingLayerError,
    path_exists,
    read_layer,
    read_raw_csv,
    read_report_csv,
    require_path,
    write_layer,
    write_report_csv,
)


@dataclass
class JobResult:
    """A job's main output (read back from where it was written) and its reports."""

    output: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class LayerPaths:
    """Where each layer lives below one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def store(self) -> str:
        return f"{self.root}/documents"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


class StageError(RuntimeError):
    """A stage of ``run_all_layers`` failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def _rows(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    # Report rows are a handful of numbers gathered by the job.
    return spark.createDataFrame(data, schema)


def build_bronze(spark: SparkSession, lines_path: str, bronze_path: str) -> JobResult:
    """Drop-file lines -> Bronze Parquet (fixed raw schema), profiled.

    Each file is built from its latest delivery.  Reports: ``table_profile``.
    """
    require_path(spark, lines_path, "raw drop files")
    lines = spark.read.parquet(lines_path)
    write_layer(drops.bronze_rows(lines, "latest"), bronze_path)
    bronze = read_layer(spark, bronze_path, "Bronze")
    return JobResult(bronze, {"table_profile": quality.table_profile(bronze)})


def build_bronze_from_csv(spark: SparkSession, csv_path: str, bronze_path: str, schema=RAW_SCHEMA) -> JobResult:
    """A CSV file or folder -> Bronze Parquet, profiled."""
    raw = read_raw_csv(spark, csv_path, schema)
    write_layer(raw, bronze_path)
    bronze = read_layer(spark, bronze_path, "Bronze")
    return JobResult(bronze, {"table_profile": quality.table_profile(bronze)})


def _child_session(spark: SparkSession) -> SparkSession:
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):  # the others are shared already
            child.conf.set(key, value)
    return child


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str, rules=RANGE_RULES) -> JobResult:
    """Bronze -> Silver with the seven cleaning steps.

    Two passes over Bronze: one aggregate for row counts, missing values and
    column means, and the write itself, during which an observation counts the deduplicated
    rows and the range violations before clamping.
    Reports: ``null_counts``, ``range_violations``, ``cleaning_audit``.
    """
    # The write and its observation run in a child session (same context and
    # settings): once a session has served an observation, later jobs that
    # capture it (Spark ML transforms) can fail to serialize.
    work = _child_session(spark)
    bronze = read_layer(work, bronze_path, "Bronze")
    cols = list(bronze.columns)
    counts = (
        bronze.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(cleaning.all_null(cols)).alias("empty_rows"),
            *[
                F.count_if(~cleaning.all_null(cols) & cleaning.missing(bronze, c)).alias(f"n{i}")
                for i, c in enumerate(cols)
            ],
            *cleaning.mean_columns(bronze),  # rows NULL in every column don't change them
        )
        .collect()[0]
    )
    rules = [r for r in rules if r[0] in cols]
    obs = Observation("silver")
    deduped = cleaning.drop_duplicate_rows(cleaning.prepare_for_dedup(bronze, counts.asDict())).observe(
        obs,
        F.count(F.lit(1)).alias("rows_out"),
        *[F.count_if(cleaning.out_of_range(c, lo, hi)).alias(f"v{i}") for i, (c, lo, hi) in enumerate(rules)],
    )
    write_layer(cleaning.finish_cleaning(deduped, rules), silver_path)
    metrics = obs.get
    rows_in, empty, out = counts["rows_in"], counts["empty_rows"], metrics["rows_out"]
    null_counts = _rows(
        spark, [(c, counts[f"n{i}"]) for i, c in enumerate(cols)], "column_name string, null_count bigint"
    )
    violations = _rows(
        spark, [(c, metrics[f"v{i}"]) for i, (c, _, _) in enumerate(rules)], "column_name string, violations bigint"
    )
    audit = _rows(spark, [(rows_in, empty, out)], "rows_in bigint, empty_rows bigint, rows_out bigint").select(
        *quality.audit_row(F.col("rows_in"), F.col("empty_rows"), F.col("rows_out"), len(cols))
    )
    silver = read_layer(spark, silver_path, "Silver")
    return JobResult(
        silver, {"null_counts": null_counts, "range_violations": violations, "cleaning_audit": audit}
    )


def gold_dataset_paths(gold_root: str) -> dict[str, str]:
    return {name: f"{gold_root}/{name}" for name in (GOLD_CATEGORY, GOLD_SEGMENT, GOLD_TOP, GOLD_DETAIL)}


def build_gold(spark: SparkSession, silver_path: str, gold_root: str) -> JobResult:
    """Silver -> Gold: the revenue detail (Parquet) and three KPI tables (CSV).

    The detail is written first and the KPIs read it back, so each KPI is one
    aggregate over the stored detail.  The scalar KPIs are one aggregate.
    Reports: ``total_sales``, ``marketing_correlation``,
    ``correlation_strength``, ``dataset_summary``.
    """
    silver = read_layer(spark, silver_path, "Silver")
    paths = gold_dataset_paths(gold_root)
    write_layer(kpis.with_revenue(silver), paths[GOLD_DETAIL])
    detail = read_layer(spark, paths[GOLD_DETAIL], "Gold detail")
    write_report_csv(kpis.sales_by_category(detail), paths[GOLD_CATEGORY])
    write_report_csv(kpis.discount_by_segment(detail), paths[GOLD_SEGMENT])
    write_report_csv(kpis.top_categories_by_units(detail), paths[GOLD_TOP])
    scalars = detail.agg(
        round_half_up(money_sum(kpis.REVENUE), 2).alias("Total_Ventas"),
        pearson(SPEND, UNITS).alias("r"),
    ).collect()[0]
    summary = kpis.dataset_summary(detail)
    r = scalars["r"]
    reports = {
        "total_sales": _rows(spark, [(scalars["Total_Ventas"],)], "Total_Ventas double"),
        "marketing_correlation": _rows(spark, [(r,)], "r double").select(
            F.round("r", 4).alias("correlation")
        ),
        "correlation_strength": _rows(spark, [(r,)], "r double").select(
            F.round("r", 4).alias("correlation"), kpis.strength_label(F.col("r")).alias("label")
        ),
        "dataset_summary": summary,
    }
    return JobResult(detail, reports)


def read_gold_kpis(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The Gold KPI tables that exist, read back with their numeric types."""
    paths = gold_dataset_paths(gold_root)
    schemas = {GOLD_CATEGORY: GOLD_CATEGORY_SCHEMA, GOLD_SEGMENT: GOLD_SEGMENT_SCHEMA, GOLD_TOP: GOLD_TOP_SCHEMA}
    return {
        name: read_report_csv(spark, paths[name], schema)
        for name, schema in schemas.items()
        if path_exists(spark, paths[name])
    }


def publish_catalog_tables(spark: SparkSession, silver_path: str, gold_root: str, catalog_root: str,
                           db: str = catalog.SQL_DATABASE) -> JobResult:
    """Silver and the Gold KPI tables -> external tables in ``db``.

    Output: (table_name, row_count) per published table.
    """
    silver = read_layer(spark, silver_path, "Silver")
    gold = read_gold_kpis(spark, gold_root)
    tables = [catalog.publish_silver_table(spark, silver, catalog_root, db)]
    keyed = {
        key: gold[name]
        for key, name in (("category", GOLD_CATEGORY), ("segment", GOLD_SEGMENT), ("top", GOLD_TOP))
        if name in gold
    }
    tables += catalog.publish_gold_tables(spark, keyed, catalog_root, db)
    return JobResult(catalog.table_row_counts(spark, tables))


def export_gold(spark: SparkSession, gold_root: str, store_in: str, store_out: str, detail_limit: int | None = 1000) -> JobResult:
    """Replace the dashboard collections with the Gold datasets.

    Collection ``ventas_categoria``, ``descuento_segmento`` and
    ``top_categorias`` get one document per KPI row (numbers stay numbers);
    ``datos_completos`` gets the detail extract with ISO dates.  A missing
    Gold dataset leaves its collection as it was; a missing Gold root is an
    error and nothing is written.  The store at ``store_out`` is changed in place;
    if there is none yet, it starts with the documents of ``store_in``.
    Output: (collection, documents) for every collection after the run.
    """
    if not path_exists(spark, gold_root):
        raise MissingLayerError("Gold", gold_root)
    new_docs = {name: documents.to_documents(df, name) for name, df in read_gold_kpis(spark, gold_root).items()}
    detail_path = gold_dataset_paths(gold_root)[GOLD_DETAIL]
    if path_exists(spark, detail_path):
        detail = read_layer(spark, detail_path, "Gold detail")
        new_docs[GOLD_DETAIL] = documents.to_documents(detail_extract(detail, detail_limit), GOLD_DETAIL)
    documents.replace_collections(spark, store_out, new_docs, start=store_in)
    written = documents.read_store(spark, store_out)
    return JobResult(documents.collection_counts(written), {"store": written})


def run_all_layers(spark: SparkSession, lines_path: str, store_in: str, root: str,
                   db: str = catalog.SQL_DATABASE) -> JobResult:
    """Drop files -> Bronze -> Silver -> Gold -> catalog -> documents, in order.

    Every stage reads what the previous one wrote.  A failing stage raises
    ``StageError`` naming it and no later stage runs.  Output: the stored
    sales-by-category KPI table, highest revenue first.
    """
    paths = LayerPaths(root)
    stages = [
        ("build_bronze", lambda: build_bronze(spark, lines_path, paths.bronze)),
        ("build_silver", lambda: build_silver(spark, paths.bronze, paths.silver)),
        ("build_gold", lambda: build_gold(spark, paths.silver, paths.gold)),
        ("publish_catalog_tables", lambda: publish_catalog_tables(spark, paths.silver, paths.gold, paths.catalog, db)),
        ("export_gold", lambda: export_gold(spark, paths.gold, store_in, paths.store)),
    ]
    results = {}
    for name, stage in stages:
        try:
            results[name] = stage()
        except Exception as exc:  # a stage failure stops the run
            raise StageError(name, exc) from exc
    gold = read_gold_kpis(spark, paths.gold)
    by_cat = gold[GOLD_CATEGORY].orderBy(
        F.col("Total_Ventas").desc_nulls_last(), F.col(RAW_COLUMNS[1]).asc_nulls_first()
    )
    reports = {f"{n}.{k}": v for n, r in results.items() for k, v in r.reports.items()}
    return JobResult(by_cat, reports)

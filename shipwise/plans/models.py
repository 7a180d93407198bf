"""Model jobs: holdout split, the three lead-time models, their leaderboard, model-scored
candidates and scenarios, and the end-to-end reallocation job.

Fitted models are kept for scoring: a :class:`TrainedModels` is built once per set of
input tables (identified by path, size and modification time) and reused by every job
of the session, so the leaderboard, the single-model predictions, the model scenarios
and the reallocation job share one modelling table and one fit per model.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import models as md
from shipwise.operators import recommend as rc
from shipwise.operators import scenarios as sc
from shipwise.operators.enrich import enrich_order_lines
from shipwise.plans.common import DEFAULT_THRESHOLD, DEFAULT_WEIGHT, dimensions, enriched_lines
from shipwise.plans.uploads import ingest_order_uploads
from shipwise.session import new_table_path, save
from shipwise.sources.tables import Dimensions, table_identity

MODEL_COLUMNS = ["row_id", "is_test", *md.NUMERIC_FEATURES, *md.CATEGORICAL_FEATURES]
SCORED_COLUMNS = [
    "row_id",
    "order_id",
    "product_name",
    "destination",
    "ship_mode",
    "received_at",
    "factory",
    "distance_km",
    "predicted_lead_time",
]
INPUT_TABLES = ["order_lines", "products", "factories", "destinations"]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.modelling_rows(enriched_lines(spark, tables_dir)).select("row_id", "is_test")


def modelling_table(enriched: DataFrame, label: str = md.LABEL) -> DataFrame:
    """Write the modelling rows once; every fit reads the files."""
    return save(md.modelling_rows(enriched, label).select(*MODEL_COLUMNS, label), "modelling_rows")


class TrainedModels:
    """The modelling table of one input, its feature encoding and the models fitted so far.

    ``label`` names the column of ``enriched`` with the lead times to learn. Lines without it
    are scored, but not learned from.
    """

    def __init__(self, enriched: DataFrame, dims: Dimensions, label: str = md.LABEL):
        self.spark, self.dims, self.label = enriched.sparkSession, dims, label
        self.enriched = save(enriched, "enriched_order_lines")
        self.rows = modelling_table(self.enriched, label)
        self.train = self.rows.where(~F.col("is_test"))
        self.spec = md.fit_features(self.train)
        self._models: dict[str, object] = {}
        self._metrics: DataFrame | None = None
        self._best: str | None = None
        self._scenarios: DataFrame | None = None
        self._lock = threading.Lock()

    def model(self, name: str):
        with self._lock:
            if name not in self._models:
                self._models[name] = md.fit_model(name, self.train, self.spec, self.label)
            return self._models[name]

    def metrics(self) -> DataFrame:
        """Holdout metrics of every model, written once, with ``is_best``."""
        if self._metrics is None:
            test = self.rows.where(F.col("is_test"))
            rows = []
            for name in md.MODEL_NAMES:
                m = md.regression_metrics(self.model(name).transform(test), self.label).first()
                rows.append((name, m["rmse"], m["mae"], m["r2"]))
            metrics, self._best = md.leaderboard(rows, self.spark)
            self._metrics = save(metrics, "model_metrics")
        return self._metrics

    def best_model(self):
        self.metrics()
        return self.model(self._best)

    def scenarios(self) -> DataFrame:
        """The scenarios under the best model, scored once and written."""
        if self._scenarios is None:
            features = [*self.spec.numeric, *self.spec.categorical]
            scored = sc.scenarios_by_features(self.enriched, self.dims.factories, md.model_scorer(self.best_model()), features)
            self._scenarios = save(scored, "model_scenarios")
        return self._scenarios


_STORE: dict[tuple, TrainedModels] = {}
_STORE_LOCK = threading.Lock()


def trained_models(spark: SparkSession, tables_dir: str) -> TrainedModels:
    key = table_identity(spark, tables_dir, INPUT_TABLES)
    with _STORE_LOCK:
        if key not in _STORE:
            dims = dimensions(spark, tables_dir)
            _STORE[key] = TrainedModels(enriched_lines(spark, tables_dir, dims), dims)
        return _STORE[key]


def _single_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    t = trained_models(spark, tables_dir)
    return t.model(name).transform(t.rows).select("row_id", "is_test", "prediction")


def linear_lead_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "Linear Regression")


def forest_lead_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "Random Forest")


def boosted_lead_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "Gradient Boosting")


def train_lead_time_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three models, write and return their holdout metrics."""
    return trained_models(spark, tables_dir).metrics()


def model_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trained_models(spark, tables_dir)
    return sc.candidate_lines(t.enriched, t.dims.factories, md.model_scorer(t.best_model()))


def model_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_models(spark, tables_dir).scenarios()


def factory_reallocation(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """Enrich, train and pick the best model, score every factory, recommend per product.

    Writes the enriched lines, the model metrics, the scenarios and the recommendations.
    """
    t = trained_models(spark, tables_dir)
    return save(rc.recommendations(t.scenarios(), t.dims.products, w), "recommendations")


def measured_reallocation(enriched: DataFrame, dims: Dimensions, label: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """Recommend a factory per product from measured lead times.

    ``label`` names the column of the enriched lines with the measured days, NULL where none
    were measured. The models learn from measured lines, and the best of them scores all lines
    at all factories. ``observed_lead_time`` is the mean of a product's measured days. Writes
    the model metrics and the recommendations.
    """
    t = TrainedModels(enriched, dims, label)
    observed = t.enriched.groupBy("product_name").agg(F.avg(label).alias("observed_lead_time"))
    found = rc.recommendations(t.scenarios(), dims.products, w).join(observed, "product_name", "left")
    first = ["product_name", "current_factory", "recommended_factory", "observed_lead_time"]
    return save(found.select(*first, *[c for c in found.columns if c not in first]), "recommendations")


def save_best_model(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Store the best lead-time model of the order lines in a new folder at ``path``."""
    md.save_model(trained_models(spark, tables_dir).best_model(), path, spark)


def score_uploaded_lines(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Write and return the predicted lead time of every uploaded line that can be located.

    The model comes from ``model_path``, where :func:`save_best_model` has stored it, and is
    not fitted again. Without a path the best model is stored first.
    """
    if model_path is None:
        model_path = new_table_path(spark, "lead_time_model")
        save_best_model(spark, tables_dir, model_path)
    model = md.load_model(model_path, spark)
    records = ingest_order_uploads(spark, tables_dir).withColumn("loaded_at", F.col("received_at"))
    located = enrich_order_lines(records, dimensions(spark, tables_dir))
    scored = model.transform(located, "predicted_lead_time")
    return save(scored.select(*SCORED_COLUMNS), "uploaded_line_scores")


def model_holdout_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout residuals of every model per region and ship mode: where the lead time is
    hard to predict, and whether a model is biased there."""
    t = trained_models(spark, tables_dir)
    parts = []
    for name in md.MODEL_NAMES:
        scored = t.model(name).transform(t.rows.where("is_test")).withColumn("model", F.lit(name))
        parts.append(md.holdout_residuals(scored, ["model", "region", "ship_mode"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_reallocation_sweep(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Model-based recommendations with risk class for every priority weight.

    The orders are scored once; all weights are decided from the written scenarios.
    """
    t = trained_models(spark, tables_dir)
    return save(rc.classified_weight_sweep(t.scenarios(), t.dims.products, threshold), "recommendation_sweep")


def model_reallocation_summary(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per priority weight: coverage, moves by risk, and the model behind them with its fit."""
    t = trained_models(spark, tables_dir)
    best = t.metrics().where("is_best").select(F.col("model").alias("best_model"), F.col("r2").alias("confidence_r2"))
    return rc.weight_summary(model_reallocation_sweep(spark, tables_dir, threshold)).crossJoin(best)

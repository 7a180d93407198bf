"""The model jobs from order lines to recommendations, with few trees."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from shipwise.functions import formula_lead_time
from shipwise.operators import models as md
from shipwise.plans import models
from shipwise.plans.common import dimensions, enriched_lines


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(md, "fit_forest", partial(md.fit_forest, num_trees=5, max_depth=5))
        patched.setattr(md, "fit_boosting", partial(md.fit_boosting, stages=12, learning_rate=0.5))
        patched.setattr(models, "_STORE", {})
        yield


@pytest.fixture(scope="module")
def metrics(spark, small_tables):
    return {r.model: r for r in models.train_lead_time_models(spark, small_tables).collect()}


def test_leaderboard_ranks_the_kept_models(spark, small_tables, metrics):
    assert set(metrics) == set(md.MODEL_NAMES)
    assert [m for m, r in metrics.items() if r.is_best] == [max(metrics, key=lambda m: metrics[m].r2)]
    jobs = [models.linear_lead_time_model, models.forest_lead_time_model, models.boosted_lead_time_model]
    labels = enriched_lines(spark, small_tables).select("row_id", md.LABEL)
    for name, job in zip(md.MODEL_NAMES, jobs):
        again = md.regression_metrics(job(spark, small_tables).where("is_test").join(labels, "row_id")).first()
        assert (again.rmse, again.mae, again.r2) == pytest.approx((metrics[name].rmse, metrics[name].mae, metrics[name].r2))
        assert 0 < again.mae <= again.rmse and 0.5 < again.r2 < 1


def test_residuals_add_up_to_the_metrics(spark, small_tables, metrics):
    parts = models.model_holdout_residuals(spark, small_tables)
    total = parts.groupBy("model").agg(F.sqrt(F.sum(F.col("lines") * F.col("rmse") ** 2) / F.sum("lines")).alias("rmse"))
    assert {r.model: r.rmse for r in total.collect()} == pytest.approx({m: r.rmse for m, r in metrics.items()})


def test_residuals_score_holdout_lines_only(spark, small_tables, metrics, monkeypatch):
    learned, transform = [], md.TreeModel.transform

    def counted(self, df, *args):
        learned.append(df.where("not is_test").count())
        return transform(self, df, *args)

    monkeypatch.setattr(md.TreeModel, "transform", counted)
    models.model_holdout_residuals(spark, small_tables)
    assert learned == [0, 0]


def test_scenarios_lead_to_recommendations(spark, small_tables, metrics):
    recommended = {r.product_name: r for r in models.factory_reallocation(spark, small_tables).collect()}
    sweep = models.model_reallocation_sweep(spark, small_tables)
    assert sweep.select("w").distinct().count() == 21
    assert {r.product_name: r.recommended_factory for r in sweep.where("w = 0.5").collect()} == {p: r.recommended_factory for p, r in recommended.items()}
    half = models.model_reallocation_summary(spark, small_tables).where("w = 0.5").first()
    best = next(r for r in metrics.values() if r.is_best)
    assert (half.best_model, half.confidence_r2) == (best.model, best.r2)
    scenarios = models.model_scenarios(spark, small_tables)
    single = models.model_candidate_scores(spark, small_tables).groupBy("product_name", "factory").agg(F.avg("predicted_lead_time").alias("lead"))
    gap = scenarios.join(single, ["product_name", "factory"]).agg(F.max(F.abs(F.col("lead") - F.col("avg_predicted_lead_time")))).first()[0]
    assert gap < 1e-9 and scenarios.count() == single.count()


@pytest.mark.parametrize("name", md.MODEL_NAMES)
def test_saved_models_predict_the_same_in_another_session(spark, small_tables, scratch, name):
    kept = models.trained_models(spark, small_tables)
    md.save_model(kept.model(name), f"{scratch}/model", spark)
    other = spark.newSession()
    loaded = md.load_model(f"{scratch}/model", other)
    files = kept.enriched.inputFiles()
    want = {r.row_id: r.prediction for r in kept.model(name).transform(kept.enriched).select("row_id", "prediction").collect()}
    got = {r.row_id: r.prediction for r in loaded.transform(other.read.parquet(*files)).select("row_id", "prediction").collect()}
    assert got == want and any(v is not None for v in got.values())


def test_measured_lead_times_replace_the_proxy(spark, small_tables):
    dims = dimensions(spark, small_tables)
    days = F.when(F.col("row_id") % 3 > 0, 3 * formula_lead_time(F.col("ship_mode"), F.col("distance_km")))
    enriched = enriched_lines(spark, small_tables, dims).withColumn("measured", days)
    found = models.measured_reallocation(enriched, dims, "measured").collect()
    counts = {r.product_name: r.n for r in enriched.groupBy("product_name").agg(F.count("measured").alias("n")).collect()}
    assert set(counts) == {r.product_name for r in found}
    for r in found:
        assert r.reassignment_needed == (r.recommended_factory != r.current_factory)
        if counts[r.product_name] >= 50:
            assert r.current_lead_time == pytest.approx(r.observed_lead_time, abs=1.5)

"""Lead-time models: least squares against numpy, metric formulas, and the laws of the
tree ensembles, on the small tables."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from shipwise.operators import models as md
from shipwise.operators import scenarios as sc
from shipwise.plans.common import dimensions, enriched_lines


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    return md.modelling_rows(enriched_lines(spark, small_tables)).cache()


def _matrix(df, spec):
    pdf = df.select(*[c.alias(f"x{i}") for i, c in enumerate(spec.columns())], md.LABEL).toPandas()
    x = pdf[[f"x{i}" for i in range(len(spec.columns()))]].to_numpy(dtype=float)
    return np.column_stack([np.ones(len(x)), x]), pdf[md.LABEL].to_numpy(dtype=float)


def test_least_squares_matches_numpy_on_collinear_design(rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    model = md.fit_least_squares(train, spec)
    x, y = _matrix(train, spec)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = np.array([r.prediction for r in model.transform(train).select("prediction").collect()])
    assert np.allclose(got, x @ beta, atol=1e-6)


def test_feature_encoding_unseen_is_zero_and_null_is_a_category(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, None)], "v double, c string")
    spec = md.fit_features(train, ["v"], ["c"])
    assert spec.categories["c"] == ["a", "b", None]
    test = spark.createDataFrame([(2.0, "a"), (2.0, "z"), (2.0, None)], "v double, c string")
    got = [list(r) for r in test.select(*spec.columns()).collect()]
    assert got == [[0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0]]
    scaled = train.select(spec.columns()[0].alias("s")).collect()
    assert [round(r.s, 6) for r in scaled] == [-1.224745, 0.0, 1.224745]


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "lead_time_days double, prediction double")
    m = md.regression_metrics(df).first()
    assert (m.rmse, m.mae) == (1.0, 0.5)
    assert m.r2 == pytest.approx(0.2)


def test_holdout_share(rows):
    n = rows.count()
    share = rows.where("is_test").count() / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5


def test_boosting_keeps_the_training_mean(rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    model = md.fit_boosting(train, spec)
    m = model.transform(train).agg(F.avg("prediction").alias("p"), F.avg(md.LABEL).alias("y")).first()
    assert m.p == pytest.approx(m.y, rel=1e-6)


def test_least_squares_with_many_categories(spark):
    train = spark.range(3000).selectExpr("double(id % 7) v", "string(id % 600) c", f"double(id % 7 + id % 600) {md.LABEL}")
    model = md.fit_least_squares(train, md.fit_features(train, ["v"], ["c"]))
    assert len(model.coefficients) == 601
    assert model.transform(train).agg(F.max(F.abs(F.col("prediction") - F.col(md.LABEL)))).first()[0] < 1e-6


def test_scenarios_by_features_equal_those_of_single_lines(spark, small_tables, rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    score = md.model_scorer(md.fit_least_squares(train, spec))
    enriched, factories = enriched_lines(spark, small_tables), dimensions(spark, small_tables).factories
    single = sc.scenarios_from_candidates(sc.candidate_lines(enriched, factories, score)).toPandas()
    equal = sc.scenarios_by_features(enriched, factories, score, [*spec.numeric, *spec.categorical]).toPandas()
    single, equal = (t.set_index(["product_name", "factory"]).sort_index() for t in (single, equal))
    assert list(single.index) == list(equal.index)
    assert np.allclose(single.astype(float), equal.astype(float), rtol=1e-9)


def test_forest_predictions_stay_within_training_labels(rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    model = md.fit_forest(train, spec)
    lo, hi = train.agg(F.min(md.LABEL), F.max(md.LABEL)).first()
    p = model.transform(rows).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_leaderboard_picks_first_on_tie(spark):
    _, best = md.leaderboard([("A", 1.0, 1.0, 0.5), ("B", 1.0, 1.0, 0.5), ("C", 1.0, 1.0, 0.4)], spark)
    assert best == "A"


def test_bootstrap_samples_draw_every_line_once_on_average(spark, rows):
    train = rows.where(~F.col("is_test"))
    # Ten times the lines merge into as many cells, so trees don't grow slower.
    more = train.crossJoin(spark.range(10))
    binned = md.fit_bins(train, md.fit_features(train), 32)
    one, ten = (md.bootstrap_samples(t, binned, md.LABEL, 3, 42).toPandas() for t in (train, more))
    assert len(ten) <= 1.05 * len(one)
    lines, mean = train.agg(F.count("*"), F.avg(md.LABEL)).first()
    for i in range(3):
        drawn = ten[f"weight_{i}"]
        assert abs(drawn.sum() - 10 * lines) < 5 * (10 * lines) ** 0.5
        assert (drawn * ten[f"label_{i}"]).sum() / drawn.sum() == pytest.approx(mean, rel=0.02)


def test_forest_predicts_the_mean_of_its_trees(rows):
    train = rows.where(~F.col("is_test"))
    model = md.fit_forest(train, md.fit_features(train), num_trees=3, max_depth=4)
    (_, forest), = model.parts
    scored = model.transform(rows).withColumn("cell", model.spec.vector()).select("cell", "prediction").distinct().limit(50).collect()
    for row in scored:
        assert row.prediction == pytest.approx(sum(tree.predict(row.cell) for tree in forest.trees) / 3)
    assert model.transform(rows).count() == rows.count()


def test_trees_split_like_mllib_trees(rows):
    train = rows.where(~F.col("is_test"))
    binned = md.fit_bins(train, md.fit_features(train), 32)
    lines = train.select(binned.vector().alias("features"), F.col(md.LABEL)).persist()
    theirs = DecisionTreeRegressor(labelCol=md.LABEL, maxDepth=4, maxBins=32).fit(lines).transform(lines).toPandas()
    cells = np.array([v.toArray() for v in theirs.features]).astype(int)
    labels = theirs[md.LABEL].to_numpy()
    sums = partial(md.level_sums, binned, cells=cells, weights=np.ones(len(cells)), labels=labels)
    ours = md.grow_tree(binned, sums, 4).judge(cells)
    assert len(set(ours)) == theirs.prediction.nunique() > 8
    assert np.allclose(ours, theirs.prediction)


def test_boosting_is_alike_in_several_tasks(rows, monkeypatch):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    one = md.fit_boosting(train, spec, stages=10)
    monkeypatch.setattr(md, "CELLS_PER_TASK", 300)
    several = md.fit_boosting(train, spec, stages=10)
    scored = several.transform(one.transform(rows, "one"), "several")
    assert scored.agg(F.max(F.abs(F.col("one") - F.col("several")))).first()[0] < 1e-6


def test_a_forest_takes_few_jobs_however_many_trees(spark, rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    spark.sparkContext.setJobGroup("forest", "forest")
    md.fit_forest(train, spec, num_trees=50)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("forest")
    spark.sparkContext.setJobGroup("", "")
    assert 0 < len(jobs) < 20


def test_cells_hold_bins_and_categories(spark):
    spec = md.FeatureSpec(["v"], {"v": 0.0}, {"v": 1.0}, ["c", "d"], {"c": ["a", "b", None], "d": ["x"]})
    binned = md.BinnedFeatures(spec, {"v": [1.0, 2.0]})
    rows = [(1.0, "a", "x"), (1.5, "b", None), (float("nan"), None, "z"), (None, "z", "x")]
    got = spark.createDataFrame(rows, "v double, c string, d string").select(binned.cell(), binned.array()).collect()
    assert [list(cell) for cell, _ in got] == [[0, 1, 1], [1, 2, 0], [2, 3, 0], [0, 0, 1]]
    features = [[0, 1, 0, 0, 1], [1, 0, 1, 0, 0], [2, 0, 0, 1, 0], [0, 0, 0, 0, 1]]
    assert [list(values) for _, values in got] == features
    assert binned.matrix(np.array([cell for cell, _ in got])).tolist() == features


def test_trees_score_lines_without_shuffling_them(spark, rows):
    train = rows.where(~F.col("is_test"))
    model = md.fit_forest(train, md.fit_features(train), num_trees=3, max_depth=4)
    plan = model.transform(md.save(rows, "lines"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_boosting_takes_a_job_per_tree(spark, rows):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    spark.sparkContext.setJobGroup("boosting", "boosting")
    md.fit_boosting(train, spec, stages=30)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setJobGroup("", "")
    assert 30 < len(jobs) < 50


def test_boosting_is_alike_level_by_level(rows, monkeypatch):
    train = rows.where(~F.col("is_test"))
    spec = md.fit_features(train)
    trees = md.fit_boosting(train, spec, stages=12)
    monkeypatch.setattr(md, "MOST_JOINT_SUMS", 0)
    levels = md.fit_boosting(train, spec, stages=12)
    scored = levels.transform(trees.transform(rows, "trees"), "levels")
    assert scored.agg(F.max(F.abs(F.col("trees") - F.col("levels")))).first()[0] < 1e-6


def test_joint_sums_give_those_of_every_level():
    spec = md.FeatureSpec(["v", "w"], {}, {}, ["c", "d"], {"c": ["a", "b", None], "d": ["x", "y"]})
    binned = md.BinnedFeatures(spec, {"v": [1.0, 2.0, 3.0], "w": [1.0]})
    random = np.random.default_rng(3)
    cells = np.stack([random.integers(low, high, 500) for low, high in ((0, 4), (0, 2), (1, 4), (1, 3))], 1).astype(np.int16)
    weights, labels = random.integers(1, 9, 500).astype(float), cells @ [1.0, 5.0, -2.0, 3.0] + random.random(500)
    joint = np.stack([md.joint_sums(binned.sizes(), 3, cells, x) for x in (weights, weights * labels)])
    seen = []

    def sums(tree, first):
        seen.append(len(tree.nodes) - first)
        found = md.sums_from_joint(binned, 3, joint, tree, first)
        assert np.allclose(found, md.level_sums(binned, tree, first, binned.matrix(cells), weights, labels))
        return found

    md.grow_tree(binned, sums, 3)
    assert seen == [1, 2, 4]

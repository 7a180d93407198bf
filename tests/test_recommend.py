"""Recommendations, risk and summaries on hand-made scenario tables (made up for the test)."""

import pytest

from shipwise.operators import recommend as rc

SCENARIOS = [
    ("P1", "A", 6.0, 1000.0), ("P1", "B", 4.0, 900.0), ("P1", "C", 5.0, 1100.0),
    ("P2", "A", 3.0, 500.0), ("P2", "B", 3.0, 500.0),
    ("P3", "A", 2.0, -200.0), ("P3", "B", 4.0, -100.0),
]
CURRENT = [("P1", "A"), ("P2", "B"), ("P3", "A"), ("P4", None)]


@pytest.fixture()
def tables(spark):
    scen = spark.createDataFrame(
        [(p, f, 0.0, lt, pr, 1) for p, f, lt, pr in SCENARIOS],
        "product_name string, factory string, avg_distance_km double, avg_predicted_lead_time double,"
        " total_adjusted_profit double, total_units bigint",
    )
    products = spark.createDataFrame(CURRENT, "product_name string, factory string")
    return scen, products


@pytest.mark.parametrize(
    "product,w,best,reduction,impact,impact_pct",
    [
        ("P1", 0.5, "C", 16.7, 100.0, 10.0),
        ("P1", 1.0, "B", 33.3, -100.0, -10.0),
        ("P2", 0.5, "A", 0.0, 0.0, 0.0),
        ("P3", 0.0, "B", -100.0, 100.0, 50.0),
        ("P3", 0.5, "B", -100.0, 100.0, 50.0),
        ("P3", 1.0, "A", 0.0, 0.0, 0.0),
    ],
)
def test_hand_computed_recommendations(tables, product, w, best, reduction, impact, impact_pct):
    scen, products = tables
    rows = {r.product_name: r for r in rc.recommendations(scen, products, w).collect()}
    assert "P4" not in rows
    r = rows[product]
    assert r.recommended_factory == best
    assert r.lead_time_reduction_pct == reduction
    assert r.profit_impact == impact
    assert r.profit_impact_pct == impact_pct
    assert r.reassignment_needed == (best != r.current_factory)


def test_scores_lie_in_unit_interval(tables):
    scen, _ = tables
    for r in rc.scenario_scores(scen, 0.3).collect():
        for v in (r.speed_score, r.profit_score, r.combined_score):
            assert 0.0 <= v <= 1.0


def test_risk_threshold_is_strict(tables):
    scen, products = tables
    recs = rc.recommendations(scen, products, 1.0)
    risk = {r.product_name: r.risk_class for r in rc.reassignment_risk(recs, -5).collect()}
    assert risk["P1"] == "high_risk"
    assert "P3" not in risk
    risk10 = {r.product_name: r.risk_class for r in rc.reassignment_risk(recs, -10).collect()}
    assert risk10["P1"] == "safe"
    summary = rc.recommendation_summary(recs, -5).first()
    assert summary.high_risk + summary.safe == summary.moves


def test_threshold_sweep_is_monotone(tables):
    scen, products = tables
    rows = sorted(rc.risk_threshold_sweep(rc.recommendations(scen, products, 1.0)).collect())
    assert len(rows) == 51
    totals = {r.high_risk + r.safe for r in rows}
    assert len(totals) == 1
    highs = [r.high_risk for r in rows]
    assert highs == sorted(highs)


def test_weight_sweep_matches_single_weights(tables):
    scen, products = tables
    sweep = rc.priority_weight_sweep(scen, products, steps=4).collect()
    for w in (0.0, 0.25, 0.5, 0.75, 1.0):
        single = {r.product_name: r.recommended_factory for r in rc.recommendations(scen, products, w).collect()}
        swept = {r.product_name: r.recommended_factory for r in sweep if r.w == w}
        assert single == swept


def test_flip_points_mark_changes(tables):
    scen, products = tables
    sweep = rc.priority_weight_sweep(scen, products, steps=4)
    flips = {(r.product_name, r.w): (r.from_factory, r.to_factory) for r in rc.recommendation_flip_points(sweep).collect()}
    rows = sorted((r.product_name, r.w, r.recommended_factory) for r in sweep.collect())
    want = {}
    for (p0, w0, f0), (p1, w1, f1) in zip(rows, rows[1:]):
        if p0 == p1 and f0 != f1:
            want[(p1, w1)] = (f0, f1)
    assert flips == want and flips

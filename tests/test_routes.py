"""Cluster labels and K-means on route tables made up for the test."""

import pytest

from shipwise.operators import routes as rt


def _routes(spark, rows):
    return spark.createDataFrame(
        rows,
        "region string, factory string, avg_distance_km double, avg_lead_time double, avg_margin_pct double,"
        " orders bigint, cluster int",
    )


@pytest.mark.parametrize(
    "means,labels",
    [
        ([7.0, 3.0], ["Moderate Routes", "Fast Routes"]),
        ([7.0, 3.0, 5.0], ["Slow Routes", "Fast Routes", "Moderate Routes"]),
        ([7.0, 3.0, 5.0, 9.0], ["Slow Routes", "Fast Routes", "Moderate Routes", None]),
    ],
)
def test_labels_follow_mean_lead_time(spark, means, labels):
    df = _routes(spark, [(f"r{i}", "f", 1.0, m, 1.0, 1, i) for i, m in enumerate(means)])
    got = {r.cluster: r.cluster_label for r in rt.label_clusters(df).collect()}
    assert [got[i] for i in range(len(means))] == labels


def test_kmeans_recovers_separated_groups(spark):
    rows = []
    for g, (x, y, z) in enumerate([(0, 0, 0), (10, 10, 10), (-10, 10, -10)]):
        for j in range(4):
            rows.append((f"g{g}", f"f{j}", 0.0, float(g), 0.0, 1, x + 0.1 * j, y - 0.1 * j, z + 0.05 * j))
    profile = spark.createDataFrame(
        rows,
        "region string, factory string, avg_distance_km double, avg_lead_time double, avg_margin_pct double,"
        " orders bigint, z_distance double, z_lead_time double, z_margin double",
    )
    out = rt.cluster_routes(profile, k=3, starts=3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.region, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 3
    labels = {r.region: r.cluster_label for r in out}
    assert labels == {"g0": "Fast Routes", "g1": "Moderate Routes", "g2": "Slow Routes"}


def test_slow_route_list_orders_by_lead_time(spark):
    rows = [("B", "f1", 0.0, 9.0, 0.0, 1, 2, 3, "Slow Routes"), ("A", "f2", 0.0, 8.0, 0.0, 1, 2, 3, "Slow Routes"),
            ("C", "f3", 0.0, 1.0, 0.0, 1, 0, 1, "Fast Routes")]
    df = spark.createDataFrame(
        rows,
        "region string, factory string, avg_distance_km double, avg_lead_time double, avg_margin_pct double,"
        " orders bigint, cluster int, cluster_rank int, cluster_label string",
    )
    r = rt.slow_route_list(df).first()
    assert r.slow_routes == "A ← f2, B ← f1"
    assert r.slow_count == 2
    none = rt.slow_route_list(df.where("cluster_label = 'Fast Routes'")).first()
    assert none.slow_routes is None and none.slow_count == 0

"""Jobs that look at all recommended moves together, with reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import planning as pl
from shipwise.operators.recommend import recommendations
from shipwise.operators.scenarios import scenario_statistics, scenarios_from_statistics
from shipwise.plans.batch_sql import CANDIDATES_CTE, recommendations_cte, scores_cte
from shipwise.plans.common import DEFAULT_WEIGHT, dimensions, enriched_lines, scenarios
from shipwise.session import save


def customer_impact_of_moves(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """How every customer's lead times change if all recommended moves are made."""
    dims = dimensions(spark, tables_dir)
    recs = save(recommendations(scenarios(spark, tables_dir, dims), dims.products, w), "recommendations")
    return pl.customer_impact(enriched_lines(spark, tables_dir, dims), recs, dims.factories)


def split_orders_after_moves(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """How many factories orders ship from, before and after the recommended moves."""
    dims = dimensions(spark, tables_dir)
    recs = save(recommendations(scenarios(spark, tables_dir, dims), dims.products, w), "recommendations")
    return pl.split_orders(enriched_lines(spark, tables_dir, dims), recs)


def dual_sourcing_plan(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """The best two factories for every product. Order lines are read once."""
    dims = dimensions(spark, tables_dir)
    statistics = save(scenario_statistics(enriched_lines(spark, tables_dir, dims)), "scenario_statistics")
    single = scenarios_from_statistics(statistics, dims.factories)
    return pl.dual_sourcing(statistics, single, recommendations(single, dims.products, w), dims.factories, w)


_RECOMMENDED = f"WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}"

CUSTOMER_IMPACT_SQL = f"""
{_RECOMMENDED}
SELECT e.customer_id, count(*) AS lines, count(*) FILTER (WHERE r.reassignment_needed) AS moved_lines,
       avg(c.predicted_lead_time) AS current_lead_time, avg(n.predicted_lead_time) AS new_lead_time,
       count(*) FILTER (WHERE n.predicted_lead_time > c.predicted_lead_time) AS slower_lines
FROM enriched e JOIN recs r USING (product_name)
JOIN scored c ON c.row_id = e.row_id AND c.factory = r.current_factory
JOIN scored n ON n.row_id = e.row_id AND n.factory = r.recommended_factory
GROUP BY e.customer_id
"""

SPLIT_ORDERS_SQL = f"""
{_RECOMMENDED},
per_order AS (
    SELECT e.order_id, count(DISTINCT e.factory) AS factories_now,
           count(DISTINCT coalesce(r.recommended_factory, e.factory)) AS factories_after, count(*) AS lines
    FROM enriched e LEFT JOIN recs r USING (product_name) GROUP BY e.order_id
)
SELECT factories_now, factories_after, count(*) AS orders, sum(lines)::BIGINT AS lines FROM per_order GROUP BY ALL
"""

DUAL_SOURCING_SQL = f"""
{_RECOMMENDED},
shipped AS (
    SELECT a.product_name, a.factory AS factory_a, b.factory AS factory_b, a.candidate_km <= b.candidate_km AS from_a,
           CASE WHEN a.candidate_km <= b.candidate_km THEN a.predicted_lead_time ELSE b.predicted_lead_time END AS lead,
           CASE WHEN a.candidate_km <= b.candidate_km THEN a.adjusted_profit ELSE b.adjusted_profit END AS profit
    FROM scored a JOIN scored b ON a.row_id = b.row_id AND a.factory < b.factory
),
pairs AS (
    SELECT product_name, factory_a, factory_b, count(*) FILTER (WHERE from_a) AS lines_a,
           count(*) FILTER (WHERE NOT from_a) AS lines_b, avg(lead) AS l, coalesce(sum(profit), 0.0) AS p
    FROM shipped GROUP BY ALL
),
rated AS (
    SELECT *, 0.5e0 * (1 - (l - min(l) OVER w) / (max(l) OVER w - min(l) OVER w + 1e-9))
              + 0.5e0 * (p - min(p) OVER w) / (max(p) OVER w - min(p) OVER w + 1e-9) AS score
    FROM pairs WINDOW w AS (PARTITION BY product_name)
),
best AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY score DESC NULLS LAST, factory_a, factory_b) = 1
)
SELECT r.product_name, b.factory_a, b.factory_b, b.lines_a, b.lines_b, r.recommended_factory AS single_factory,
       s.avg_predicted_lead_time - b.l AS lead_time_gain, b.p - s.total_adjusted_profit AS profit_gain
FROM recs r JOIN best b USING (product_name)
JOIN scenarios s ON s.product_name = r.product_name AND s.factory = r.recommended_factory
"""

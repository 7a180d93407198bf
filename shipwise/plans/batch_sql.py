"""Reference SQL for the batch jobs, in DuckDB's dialect, over views named after the tables.

Each constant states what one job returns, written independently of the DataFrame code;
the tests run both and compare. Shared steps are common table expressions.
"""

# Current version of each line: the greatest loaded_at per row_id (tied rows are copies).
CURRENT_LINES_CTE = """
current_lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS _rn
        FROM order_lines)
    WHERE _rn = 1
)"""

# Ship mode -> (base days, kilometres per day).
SHIP_MODES_CTE = """
ship_modes(ship_mode, base_days, km_per_day) AS (
    VALUES ('Same Day', 0.5e0, 3000e0), ('First Class', 2e0, 1200e0),
           ('Second Class', 3.5e0, 700e0), ('Standard Class', 5e0, 400e0)
)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"12742.0e0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))"
    )


def _uniform(salt: str, start: int) -> str:
    return (
        f"((('0x' || substr(md5('{salt}:' || row_id::VARCHAR), {start}, 8))::BIGINT)::DOUBLE + 0.5e0)"
        " / 4294967296.0e0"
    )


NOISE = f"0.6e0 * sqrt(-2.0e0 * ln({_uniform('42', 1)})) * cos(6.283185307179586e0 * {_uniform('42', 9)})"

ENRICHED_CTE = (
    CURRENT_LINES_CTE
    + ","
    + SHIP_MODES_CTE
    + f""",
assigned AS (
    SELECT p.product_name, p.factory, f.lat AS factory_lat, f.lon AS factory_lon
    FROM products p JOIN factories f ON p.factory = f.factory
),
located AS (
    SELECT c.*, a.factory, d.lat AS dest_lat, d.lon AS dest_lon, a.factory_lat, a.factory_lon,
           {_haversine('a.factory_lat', 'a.factory_lon', 'd.lat', 'd.lon')} AS distance_km
    FROM current_lines c
    JOIN assigned a ON c.product_name = a.product_name
    JOIN destinations d ON c.destination = d.destination
),
raw_lead AS (
    SELECT l.*, m.base_days + l.distance_km / m.km_per_day + {NOISE} AS _raw
    FROM located l LEFT JOIN ship_modes m ON l.ship_mode = m.ship_mode
),
enriched AS (
    SELECT * EXCLUDE (_raw),
           round_even(CASE WHEN _raw < 0.3e0 THEN 0.3e0 ELSE _raw END * 100.0e0, 0) / 100.0e0
               AS lead_time_days,
           CASE WHEN sales = 0 THEN NULL ELSE gross_profit / sales * 100.0e0 END AS margin_pct
    FROM raw_lead
)"""
)

ENRICHED_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, country, city, destination,"
    " postal_code, division, region, product_id, product_name, units, sales, gross_profit, cost,"
    " loaded_at, factory, dest_lat, dest_lon, factory_lat, factory_lon, distance_km,"
    " lead_time_days, margin_pct"
)

CURRENT_ORDER_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM current_lines"

ENRICHED_ORDER_LINES_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS} FROM enriched"

UNMATCHED_ORDER_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT c.row_id, c.product_name, c.destination,
       CASE WHEN p.product_name IS NULL THEN 'unknown_product'
            WHEN p.factory IS NULL THEN 'unassigned_product'
            ELSE 'unknown_destination' END AS reason
FROM current_lines c
LEFT JOIN products p ON c.product_name = p.product_name
LEFT JOIN destinations d ON c.destination = d.destination
WHERE p.product_name IS NULL OR p.factory IS NULL OR d.destination IS NULL
"""

PRODUCT_ASSIGNMENT_CHECK_SQL = f"""
WITH {CURRENT_LINES_CTE},
per_product AS (SELECT product_name, count(*) AS lines FROM current_lines GROUP BY product_name)
SELECT p.product_name, p.product_id, p.factory,
       CASE WHEN p.factory IS NOT NULL AND f.factory IS NULL THEN 'unknown_factory'
            WHEN p.factory IS NULL THEN 'unassigned' ELSE 'ok' END AS status,
       coalesce(pp.lines, 0) AS lines
FROM products p
LEFT JOIN factories f ON p.factory = f.factory
LEFT JOIN per_product pp ON p.product_name = pp.product_name
"""

KEY_MISMATCH_SQL = f"""
WITH {CURRENT_LINES_CTE}, {SHIP_MODES_CTE.strip()},
vals AS (
    SELECT 'product_name' AS key_name, product_name AS value FROM current_lines
    UNION ALL SELECT 'destination', destination FROM current_lines
    UNION ALL SELECT 'ship_mode', ship_mode FROM current_lines
),
lookups AS (
    SELECT 'product_name' AS key_name, product_name AS lookup FROM products
    UNION ALL SELECT 'destination', destination FROM destinations
    UNION ALL SELECT 'ship_mode', ship_mode FROM ship_modes
),
counted AS (SELECT key_name, value, count(*) AS lines FROM vals GROUP BY ALL),
missing AS (
    SELECT c.* FROM counted c
    WHERE NOT EXISTS (SELECT 1 FROM lookups l WHERE l.key_name = c.key_name AND l.lookup = c.value)
)
SELECT m.key_name, m.value,
       (SELECT min(l.lookup) FROM lookups l
        WHERE l.key_name = m.key_name
          AND lower(regexp_replace(l.lookup, '^\\s+|\\s+$', '', 'g'))
            = lower(regexp_replace(m.value, '^\\s+|\\s+$', '', 'g'))) AS near_match,
       m.lines
FROM missing m
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 19 AS n_columns FROM order_lines"

ORDER_LINE_COLUMNS = [
    ("row_id", "bigint"), ("order_id", "string"), ("order_date", "date"), ("ship_date", "date"),
    ("ship_mode", "string"), ("customer_id", "bigint"), ("country", "string"), ("city", "string"),
    ("destination", "string"), ("postal_code", "string"), ("division", "string"), ("region", "string"),
    ("product_id", "string"), ("product_name", "string"), ("units", "bigint"), ("sales", "double"),
    ("gross_profit", "double"), ("cost", "double"), ("loaded_at", "timestamp"),
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) AS rows,"
    f" count({c}) AS non_null, count(*) - count({c}) AS nulls FROM order_lines"
    for i, (c, t) in enumerate(ORDER_LINE_COLUMNS)
)

NUMERIC_COLUMNS = ["row_id", "customer_id", "units", "sales", "gross_profit", "cost"]

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,"
    f" stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,"
    f" quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,"
    f" quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM order_lines"
    for c in NUMERIC_COLUMNS
)

TEXT_COLUMNS = [c for c, t in ORDER_LINE_COLUMNS if t in ("string", "date")]

TEXT_SUMMARY_SQL = f"""
WITH vals AS (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, strftime({c}, '%Y-%m-%d') AS value FROM order_lines" if t == "date" else f"SELECT '{c}' AS column_name, {c} AS value FROM order_lines" for c, t in ORDER_LINE_COLUMNS if t in ("string", "date"))}
),
counted AS (SELECT column_name, value, count(*) AS freq FROM vals WHERE value IS NOT NULL GROUP BY ALL),
names(column_name) AS (VALUES {", ".join(f"('{c}')" for c in TEXT_COLUMNS)})
SELECT n.column_name, coalesce(sum(c.freq), 0) AS count, count(c.value) AS unique,
       arg_min(c.value, (-c.freq, c.value)) AS top,
       max(c.freq) AS freq
FROM names n LEFT JOIN counted c ON n.column_name = c.column_name
GROUP BY n.column_name
"""

PREVIEW_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY row_id, loaded_at) AS position, *
FROM (SELECT * FROM order_lines ORDER BY row_id, loaded_at LIMIT 5)
"""

PREVIEW_TAIL_SQL = """
SELECT row_number() OVER (ORDER BY row_id, loaded_at) AS position, *
FROM (SELECT * FROM order_lines ORDER BY row_id DESC, loaded_at DESC LIMIT 5)
"""

FILTER_CHOICES_SQL = f"""
WITH {ENRICHED_CTE},
vals AS (
    SELECT DISTINCT 'product_name' AS column_name, product_name AS value FROM enriched
    UNION SELECT 'region', region FROM enriched
    UNION SELECT 'ship_mode', ship_mode FROM enriched
)
SELECT column_name, value,
       row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS position
FROM vals WHERE value IS NOT NULL
"""

FILTERED_LINES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {ENRICHED_COLUMNS} FROM enriched
WHERE product_name = 'Cocoa Bar - Classic Milk' AND ship_mode = 'Standard Class'
"""

FILTERED_TOTALS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT count(*) AS orders, coalesce(sum(sales), 0.0) AS total_sales FROM enriched
WHERE product_name = 'Cocoa Bar - Classic Milk' AND ship_mode = 'Standard Class'
"""

HEADLINE_FIGURES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT count(*) AS total_orders, count(DISTINCT product_name) AS products,
       (SELECT count(*) FROM factories) AS factories, avg(lead_time_days) AS avg_lead_time
FROM enriched
"""

LINES_PER_FACTORY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT factory, count(*) AS orders FROM enriched GROUP BY factory
"""

LEAD_TIME_BOX_SQL = f"""
WITH {ENRICHED_CTE},
vals AS (SELECT region, lead_time_days AS v FROM enriched WHERE region IS NOT NULL AND lead_time_days IS NOT NULL),
q AS (
    SELECT region, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY region
),
w AS (
    SELECT q.*, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
           max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
    FROM q JOIN vals USING (region) GROUP BY ALL
)
SELECT w.region, n, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE v < lower_whisker OR v > upper_whisker) AS outliers
FROM w JOIN vals USING (region) GROUP BY ALL
"""

PROXY_NOISE_SQL = f"""
WITH {ENRICHED_CTE},
f AS (
    SELECT e.ship_mode, e.lead_time_days, m.base_days + e.distance_km / m.km_per_day AS f
    FROM enriched e LEFT JOIN ship_modes m ON e.ship_mode = m.ship_mode
    WHERE e.lead_time_days IS NOT NULL
)
SELECT ship_mode, count(*) AS lines, count(*) FILTER (WHERE lead_time_days = 0.3e0) AS at_floor,
       count(*) FILTER (WHERE f >= 2.5) AS checked_lines,
       avg(lead_time_days - f) FILTER (WHERE f >= 2.5) AS mean_error,
       sqrt(avg((lead_time_days - f) * (lead_time_days - f)) FILTER (WHERE f >= 2.5)) AS rmse
FROM f GROUP BY ship_mode
"""

SHIP_DATE_OFFSETS_SQL = f"""
WITH {CURRENT_LINES_CTE},
o AS (SELECT year(order_date) AS order_year, ship_date - order_date AS off FROM current_lines)
SELECT order_year, count(*) AS lines, count(off) AS with_ship_date, min(off) AS min_offset,
       quantile_disc(off, 0.5) AS median_offset, max(off) AS max_offset,
       count(*) FILTER (WHERE off > 900) AS over_900, count(*) FILTER (WHERE off < 0) AS negative
FROM o GROUP BY order_year
"""

FACTORY_POINTS_SQL = "SELECT factory AS name, lat, lon, 'Factory' AS point_type FROM factories"

FACTORY_DESTINATION_KM_SQL = f"""
SELECT f.factory, d.destination, {_haversine('f.lat', 'f.lon', 'd.lat', 'd.lon')} AS distance_km
FROM factories f CROSS JOIN destinations d
"""

CANDIDATES_CTE = (
    ENRICHED_CTE
    + f""",
candidates AS (
    SELECT e.row_id, e.product_name, f.factory, f.factory = e.factory AS is_current,
           {_haversine('f.lat', 'f.lon', 'e.dest_lat', 'e.dest_lon')} AS candidate_km,
           e.ship_mode, e.units, e.gross_profit, e.distance_km
    FROM enriched e CROSS JOIN factories f
),
scored AS (
    SELECT c.row_id, c.product_name, c.factory, c.is_current, c.candidate_km,
           m.base_days + c.candidate_km / m.km_per_day AS predicted_lead_time,
           0.0018e0 * c.units * (c.candidate_km - c.distance_km) AS freight_delta,
           c.gross_profit - 0.0018e0 * c.units * (c.candidate_km - c.distance_km) AS adjusted_profit,
           c.units
    FROM candidates c LEFT JOIN ship_modes m ON c.ship_mode = m.ship_mode
),
scenarios AS (
    SELECT product_name, factory, avg(candidate_km) AS avg_distance_km,
           avg(predicted_lead_time) AS avg_predicted_lead_time,
           coalesce(sum(adjusted_profit), 0.0) AS total_adjusted_profit, sum(units) AS total_units
    FROM scored GROUP BY product_name, factory
)"""
)

FORMULA_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM scored"

FORMULA_SCENARIO_TABLE_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM scenarios"

FACTORY_COMPARISON_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT row_number() OVER (ORDER BY s.avg_predicted_lead_time ASC NULLS LAST, s.factory) AS position,
       s.factory, s.avg_distance_km, s.avg_predicted_lead_time, s.total_adjusted_profit,
       coalesce(s.factory = p.factory, false) AS is_current
FROM scenarios s JOIN products p ON s.product_name = p.product_name
WHERE s.product_name = 'Cocoa Bar - Classic Milk'
"""


def scores_cte(weight: str = "0.5e0", by: str = "product_name") -> str:
    return f"""
scores AS (
    SELECT s.*,
        1 - (avg_predicted_lead_time - min(avg_predicted_lead_time) OVER w)
            / (max(avg_predicted_lead_time) OVER w - min(avg_predicted_lead_time) OVER w + 1e-9) AS speed_score,
        (total_adjusted_profit - min(total_adjusted_profit) OVER w)
            / (max(total_adjusted_profit) OVER w - min(total_adjusted_profit) OVER w + 1e-9) AS profit_score
    FROM scenarios s
    WINDOW w AS (PARTITION BY {by})
),
blended AS (
    SELECT *, {weight} * speed_score + (1 - {weight}) * profit_score AS combined_score FROM scores
)"""


def recommendations_cte(by: str = "product_name") -> str:
    return f"""
ranked AS (
    SELECT b.*, p.current_factory,
           row_number() OVER (PARTITION BY {by} ORDER BY combined_score DESC NULLS LAST, factory) AS _rank,
           max(CASE WHEN factory = current_factory THEN avg_predicted_lead_time END) OVER (PARTITION BY {by}) AS l_cur,
           max(CASE WHEN factory = current_factory THEN total_adjusted_profit END) OVER (PARTITION BY {by}) AS p_cur,
           max(CASE WHEN factory = current_factory THEN 1 ELSE 0 END) OVER (PARTITION BY {by}) AS has_cur
    FROM blended b
    JOIN (SELECT product_name, factory AS current_factory FROM products WHERE factory IS NOT NULL) p
      USING (product_name)
),
recs AS (
    SELECT {by.replace("product_name", "").strip(", ") + ", " if by != "product_name" else ""}product_name, current_factory, factory AS recommended_factory,
           round_even(l_cur * 100, 0) / 100 AS current_lead_time,
           round_even(avg_predicted_lead_time * 100, 0) / 100 AS recommended_lead_time,
           round_even(CASE WHEN l_cur = 0 THEN NULL ELSE (l_cur - avg_predicted_lead_time) / l_cur * 100 END * 10, 0) / 10
               AS lead_time_reduction_pct,
           round_even((total_adjusted_profit - p_cur) * 100, 0) / 100 AS profit_impact,
           round_even((total_adjusted_profit - p_cur) / (abs(p_cur) + 1e-9) * 100 * 10, 0) / 10 AS profit_impact_pct,
           factory <> current_factory AS reassignment_needed
    FROM ranked WHERE _rank = 1 AND has_cur = 1
)"""


SCENARIO_SCORES_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}
SELECT product_name, factory, speed_score, profit_score, combined_score FROM blended
"""

FORMULA_RECOMMENDATIONS_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}
SELECT * FROM recs
"""

MOVES_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}
SELECT *, row_number() OVER (ORDER BY lead_time_reduction_pct DESC NULLS LAST, product_name) AS position
FROM recs WHERE reassignment_needed
"""

WHAT_IF_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}
SELECT 'Current' AS scenario, current_factory AS factory, current_lead_time AS lead_time, reassignment_needed
FROM recs WHERE product_name = 'Cocoa Bar - Classic Milk'
UNION ALL
SELECT 'Recommended', recommended_factory, recommended_lead_time, reassignment_needed
FROM recs WHERE product_name = 'Cocoa Bar - Classic Milk'
"""

RISK_CLASSES_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}
SELECT product_name, current_factory, recommended_factory, lead_time_reduction_pct, profit_impact_pct,
       CASE WHEN profit_impact_pct IS NULL THEN NULL
            WHEN profit_impact_pct < -5 THEN 'high_risk' ELSE 'safe' END AS risk_class
FROM recs WHERE reassignment_needed
"""

RECOMMENDATION_HEADLINE_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()}
SELECT count(*) AS products, count(*) FILTER (WHERE reassignment_needed) AS moves,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE reassignment_needed) * 100.0e0 / count(*) END AS coverage_pct,
       count(*) FILTER (WHERE reassignment_needed AND profit_impact_pct < -5) AS high_risk,
       count(*) FILTER (WHERE reassignment_needed AND profit_impact_pct >= -5) AS safe
FROM recs
"""

WEIGHT_SWEEP_SQL = (
    "WITH "
    + CANDIDATES_CTE.replace(
        """scenarios AS (
    SELECT product_name, factory,""",
        """base_scenarios AS (
    SELECT product_name, factory,""",
    )
    + """,
scenarios AS (
    SELECT k / 20.0e0 AS w, b.* FROM base_scenarios b CROSS JOIN range(21) t(k)
), """
    + scores_cte("w", "w, product_name").strip()
    + ", "
    + recommendations_cte("w, product_name").strip()
    + "\nSELECT * FROM recs"
)

YEARLY_SCENARIOS_CTE = (
    CANDIDATES_CTE.split("scenarios AS (")[0]
    + """scenarios AS (
    SELECT year(e.order_date) AS year, s.product_name, s.factory, avg(predicted_lead_time) AS avg_predicted_lead_time,
           coalesce(sum(adjusted_profit), 0.0) AS total_adjusted_profit, count(*) AS lines
    FROM scored s JOIN enriched e USING (row_id) GROUP BY ALL
)"""
)

BACKTEST_SQL = f"""
WITH {YEARLY_SCENARIOS_CTE}, {scores_cte(by="year, product_name").strip()}, {recommendations_cte("year, product_name").strip()}
SELECT r.year::INTEGER AS decision_year, r.product_name, r.current_factory, r.recommended_factory, c.lines AS next_lines,
       c.avg_predicted_lead_time - b.avg_predicted_lead_time AS lead_time_gain,
       b.total_adjusted_profit - c.total_adjusted_profit AS profit_gain,
       n.recommended_factory AS next_recommended,
       coalesce(n.recommended_factory = r.recommended_factory, false) AS still_best
FROM recs r
JOIN scenarios c ON c.year = r.year + 1 AND c.product_name = r.product_name AND c.factory = r.current_factory
JOIN scenarios b ON b.year = r.year + 1 AND b.product_name = r.product_name AND b.factory = r.recommended_factory
LEFT JOIN recs n ON n.year = r.year + 1 AND n.product_name = r.product_name
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {CANDIDATES_CTE}, {scores_cte().strip()}, {recommendations_cte().strip()},
t AS (SELECT k::INTEGER AS threshold FROM range(-50, 1) r(k))
SELECT t.threshold,
       count(r.product_name) FILTER (WHERE r.profit_impact_pct < t.threshold) AS high_risk,
       count(r.product_name) FILTER (WHERE NOT (r.profit_impact_pct < t.threshold) OR r.profit_impact_pct IS NULL) AS safe
FROM t LEFT JOIN recs r ON r.reassignment_needed
GROUP BY t.threshold
"""

ROUTE_PROFILE_SQL = f"""
WITH {ENRICHED_CTE},
routes AS (
    SELECT region, factory, avg(distance_km) AS avg_distance_km, avg(lead_time_days) AS avg_lead_time,
           avg(margin_pct) AS avg_margin_pct, count(*) AS orders
    FROM enriched WHERE region IS NOT NULL GROUP BY region, factory
),
m AS (
    SELECT avg(avg_distance_km) AS md, stddev_samp(avg_distance_km) AS sd,
           avg(avg_lead_time) AS ml, stddev_samp(avg_lead_time) AS sl,
           avg(avg_margin_pct) AS mm, stddev_samp(avg_margin_pct) AS sm
    FROM routes
)
SELECT region, factory, avg_distance_km, avg_lead_time, avg_margin_pct, orders,
       CASE WHEN avg_distance_km IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (avg_distance_km - md) / sd END AS z_distance,
       CASE WHEN avg_lead_time IS NULL THEN NULL WHEN sl IS NULL OR sl = 0 THEN 0.0 ELSE (avg_lead_time - ml) / sl END AS z_lead_time,
       CASE WHEN avg_margin_pct IS NULL THEN NULL WHEN sm IS NULL OR sm = 0 THEN 0.0 ELSE (avg_margin_pct - mm) / sm END AS z_margin
FROM routes CROSS JOIN m
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT row_id, {_uniform('split:42', 1)} < 0.2e0 AS is_test
FROM enriched
WHERE lead_time_days IS NOT NULL AND distance_km IS NOT NULL AND units IS NOT NULL AND sales IS NOT NULL
"""

DUPLICATE_LINES_SQL = """
WITH rep AS (
    SELECT * FROM order_lines WHERE row_id IN (SELECT row_id FROM order_lines GROUP BY row_id HAVING count(*) > 1)
),
versions AS (SELECT row_id, count(*) AS versions FROM (SELECT DISTINCT * FROM rep) GROUP BY row_id),
stats AS (
    SELECT row_id, count(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
           list_sort(list_filter([
               CASE WHEN count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_id' END,
               CASE WHEN count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_date' END,
               CASE WHEN count(DISTINCT ship_date) + max(CASE WHEN ship_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ship_date' END,
               CASE WHEN count(DISTINCT ship_mode) + max(CASE WHEN ship_mode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ship_mode' END,
               CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
               CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
               CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
               CASE WHEN count(DISTINCT destination) + max(CASE WHEN destination IS NULL THEN 1 ELSE 0 END) > 1 THEN 'destination' END,
               CASE WHEN count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'postal_code' END,
               CASE WHEN count(DISTINCT division) + max(CASE WHEN division IS NULL THEN 1 ELSE 0 END) > 1 THEN 'division' END,
               CASE WHEN count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) > 1 THEN 'region' END,
               CASE WHEN count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_id' END,
               CASE WHEN count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_name' END,
               CASE WHEN count(DISTINCT units) + max(CASE WHEN units IS NULL THEN 1 ELSE 0 END) > 1 THEN 'units' END,
               CASE WHEN count(DISTINCT sales) + max(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sales' END,
               CASE WHEN count(DISTINCT gross_profit) + max(CASE WHEN gross_profit IS NULL THEN 1 ELSE 0 END) > 1 THEN 'gross_profit' END,
               CASE WHEN count(DISTINCT cost) + max(CASE WHEN cost IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cost' END
           ], lambda x: x IS NOT NULL)) AS changed_columns
    FROM rep GROUP BY row_id
)
SELECT s.row_id, s.copies, v.versions, s.first_loaded, s.last_loaded, s.changed_columns
FROM stats s JOIN versions v USING (row_id)
"""

FLIP_POINTS_SQL = WEIGHT_SWEEP_SQL.replace(
    "\nSELECT * FROM recs",
    """
SELECT product_name, w, from_factory, to_factory FROM (
    SELECT product_name, w, recommended_factory AS to_factory,
           lag(recommended_factory) OVER (PARTITION BY product_name ORDER BY w) AS from_factory
    FROM recs)
WHERE from_factory IS NOT NULL AND from_factory <> to_factory""",
)

"""Column expressions shared by the operators. All are built-in Spark SQL functions, so
they stay inside whole-stage code generation."""

from shipwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from shipwise.functions.numeric import nan_to_null, round_half_even
from shipwise.functions.noise import seeded_normal, seeded_uniform
from shipwise.functions.shipping import (
    FREIGHT_RATE_PER_UNIT_KM,
    LEAD_TIME_FLOOR_DAYS,
    SHIP_MODES,
    formula_lead_time,
    proxy_lead_time,
    ship_mode_base_days,
    ship_mode_km_per_day,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "FREIGHT_RATE_PER_UNIT_KM",
    "LEAD_TIME_FLOOR_DAYS",
    "SHIP_MODES",
    "formula_lead_time",
    "haversine_km",
    "nan_to_null",
    "proxy_lead_time",
    "round_half_even",
    "seeded_normal",
    "seeded_uniform",
    "ship_mode_base_days",
    "ship_mode_km_per_day",
]

"""Ship-mode parameters and the lead-time formulas built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipwise.functions.numeric import round_half_even

# Ship mode -> (base days, kilometres travelled per day) of the proxy lead time.
# Modes match exactly; any other text has no lead time.
SHIP_MODES: dict[str, tuple[float, float]] = {
    "Same Day": (0.5, 3000.0),
    "First Class": (2.0, 1200.0),
    "Second Class": (3.5, 700.0),
    "Standard Class": (5.0, 400.0),
}

# Freight cost per unit shipped per kilometre, used to price a change of factory.
FREIGHT_RATE_PER_UNIT_KM = 0.0018

# Shortest proxy lead time in days.
LEAD_TIME_FLOOR_DAYS = 0.3


def _lookup(ship_mode: Column, index: int, modes: dict[str, tuple[float, float]]) -> Column:
    expr = None
    for name, params in modes.items():
        value = F.lit(float(params[index]))
        expr = F.when(ship_mode == F.lit(name), value) if expr is None else expr.when(
            ship_mode == F.lit(name), value
        )
    return expr.otherwise(F.lit(None).cast("double"))


def ship_mode_base_days(ship_mode: Column, modes: dict | None = None) -> Column:
    """Base handling days of a ship mode; NULL for an unknown or NULL mode."""
    return _lookup(ship_mode, 0, modes or SHIP_MODES)


def ship_mode_km_per_day(ship_mode: Column, modes: dict | None = None) -> Column:
    """Kilometres per day of a ship mode; NULL for an unknown or NULL mode."""
    return _lookup(ship_mode, 1, modes or SHIP_MODES)


def formula_lead_time(ship_mode: Column, distance_km: Column, modes: dict | None = None) -> Column:
    """Noise-free lead time ``base + km / speed``, unrounded and unclipped."""
    return ship_mode_base_days(ship_mode, modes) + distance_km / ship_mode_km_per_day(
        ship_mode, modes
    )


def proxy_lead_time(
    ship_mode: Column,
    distance_km: Column,
    noise: Column,
    floor: float = LEAD_TIME_FLOOR_DAYS,
    modes: dict | None = None,
) -> Column:
    """``round(max(base + km/speed + noise, floor), 2)`` with halves to even.

    A NULL formula stays NULL (``greatest`` would turn it into the floor).
    """
    raw = formula_lead_time(ship_mode, distance_km, modes) + noise
    clipped = F.when(raw < F.lit(floor), F.lit(floor)).otherwise(raw)
    return round_half_even(clipped, 2)

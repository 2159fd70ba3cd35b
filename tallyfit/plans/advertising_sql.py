"""DuckDB SQL reference queries for the jobs in ``advertising``."""

DERIVED_COLUMNS = """
SELECT market_id, units_sold, tv + radio + newspaper AS total_spend, tv * tv AS tv_squared,
       radio * radio AS radio_squared, newspaper * newspaper AS newspaper_squared
FROM ad_markets
"""

LABELED_VECTORS = """
SELECT market_id, [tv, radio, newspaper] AS features, units_sold AS label
FROM ad_markets
WHERE isfinite(tv) AND isfinite(radio) AND isfinite(newspaper) AND isfinite(units_sold)
"""

"""Shared fragments of the reference SQL that states, over the raw tables
registered as views (``yellow_trips``, ``taxi_zones``, ...), what the jobs
return.  The statements are plain SQL that DuckDB and most engines accept, and
the tests compare each job with its statement."""

from __future__ import annotations

from cablake.functions.tokens import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


# The zone lookup with missing-value tokens as NULL.
ZONES_CTE = (
    "zones_clean AS (SELECT CAST(locationid AS BIGINT) AS locationid, "
    + ", ".join(_clean(c) for c in ("borough", "zone", "service_zone"))
    + " FROM taxi_zones)"
)

# Trips with both zones attached by plain left joins.
ENRICHED_CTE = (
    ZONES_CTE
    + ", enriched AS (SELECT t.*, pz.borough AS PUBorough, pz.zone AS PUZone, "
    "dz.borough AS DOBorough, dz.zone AS DOZone, pz.service_zone AS service_zone "
    "FROM yellow_trips t "
    "LEFT JOIN zones_clean pz ON t.pulocationid = pz.locationid "
    "LEFT JOIN zones_clean dz ON t.dolocationid = dz.locationid)"
)


def money_sum(c: str) -> str:
    """Exact sum of an amount fixed to 6 places, rounded half away from zero to cents."""
    return f"CAST(ROUND(SUM(CAST({c} AS DECIMAL(28,6))), 2) AS DECIMAL(38,2))"


def exact_pct(n: str, d: str) -> str:
    """n x 100 / d for counts, rounded half up to 2 places in integer arithmetic."""
    return f"CAST(CAST((({n}) * 20000 + ({d})) // (2 * ({d})) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


def source_month(c: str = "source_file") -> str:
    return f"NULLIF(regexp_extract({c}, '(\\d{{4}}-\\d{{2}})', 1), '')"

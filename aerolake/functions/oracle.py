"""Building blocks of the SQL statements that state what each report returns.

The statements are written for DuckDB over the landed tables registered as
views under their own names. Landed measures may hold NaN, which a query
treats as missing, so each statement starts from ``clean``: the flight
records with every float NaN replaced by NULL.
"""

from __future__ import annotations

from aerolake.schemas import FLOAT_COLUMNS

CLEAN_FLIGHTS_CTE = (
    "clean AS (SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FLOAT_COLUMNS
    )
    + ") FROM flights)"
)


def with_clean(body: str) -> str:
    """Prefix a statement that reads ``clean`` with the cleaning CTE."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {CLEAN_FLIGHTS_CTE},\n{body[5:]}"
    return f"WITH {CLEAN_FLIGHTS_CTE}\n{body}"

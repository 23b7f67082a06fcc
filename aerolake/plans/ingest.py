"""CSV ingest jobs over a landing area of flight deliveries.

See :mod:`aerolake.sources.landing` for the folder layout. The load is all
or nothing: every delivery is audited first, and a single failing one stops
the job before the bronze table is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans import append
from aerolake.schemas import BRONZE_DB, FLIGHT_NAMES
from aerolake.session import lake_root
from aerolake.sources import catalog, landing


def audit_landing(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: data lines, failing lines, header validity and the verdict."""
    return landing.audit_deliveries(landing.read_landing(spark, root))


def load_flights_csv(spark: SparkSession, root: str, table: str = f"{BRONZE_DB}.flights") -> DataFrame:
    """Parse every delivery under ``root`` into ``table``, or fail and write nothing.

    A delivery fails on a missing data line, a bad header, a line without
    31 fields, an integer that is empty or out of range, or an empty key
    code; a parsed key that is missing (NA, NaN) fails as well. The checks
    are one aggregation over the lines, after one over the file splits; the
    write is the third pass. Returns the written table.
    """
    area = landing.read_landing(spark, root)
    bad = landing.delivery_stats(area).where(~F.col("passed") | (F.col("missing_keys") > 0))
    if some := bad.limit(5).collect():
        names = [f"{r['file_name']}@{r['landed_at']}" for r in some]
        raise landing.DeliveryRejected(f"{bad.count()} deliveries failed the checks, e.g. {names}")
    lake = lake_root(spark)
    catalog.ensure_databases(spark, lake)
    return append.replace_flights(landing.parse_flights(area), lake, table)


def read_flights_head(spark: SparkSession, root: str, n: int = 500_000) -> DataFrame:
    """The first ``n`` flight rows of passing deliveries in file order, numbered."""
    return landing.head_rows(spark, root, n)


def _audit_sql() -> str:
    from aerolake.schemas import FLIGHT_TYPES, INTEGER_COLUMNS
    from aerolake.sources.landing import INTEGER_RANGES, TEXT_KEYS

    def field(name: str) -> str:
        return f"f[list_position(header, '{name}')]"

    checks = [f"len(f) <> {len(FLIGHT_NAMES)}"]
    for c in INTEGER_COLUMNS:
        lo, hi = INTEGER_RANGES[FLIGHT_TYPES[c].simpleString()]
        v = field(c)
        d = f"TRY_CAST({v} AS DOUBLE)"
        checks.append(
            f"NOT coalesce(regexp_full_match({v}, ' *[+-]?[0-9]+([.]0*)? *') AND {d} BETWEEN {lo} AND {hi}, false)"
        )
    for c in TEXT_KEYS:
        checks.append(f"coalesce({field(c)}, '') = ''")
    names = ", ".join(f"'{n}'" for n in sorted(FLIGHT_NAMES))
    return f"""
WITH l AS (SELECT file_name, landed_at, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM flight_csv_lines),
h AS (SELECT file_name, landed_at,
             list_transform(string_split(line, ','),
                            lambda x: lower(regexp_replace(x, '^"(.*)"$', '\\1'))) AS header
      FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.landed_at, h.header,
             list_transform(string_split(l.line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1'))
               AS f
      FROM l JOIN h USING (file_name, landed_at) WHERE l.line_no > 1),
per AS (SELECT file_name, landed_at, count(*)::BIGINT AS data_lines,
               count(*) FILTER (WHERE {' OR '.join(checks)})::BIGINT AS failed_lines
        FROM d GROUP BY file_name, landed_at)
SELECT h.file_name, h.landed_at, coalesce(per.data_lines, 0)::BIGINT AS data_lines,
       coalesce(per.failed_lines, 0)::BIGINT AS failed_lines,
       list_sort(h.header) = [{names}] AS header_ok,
       list_sort(h.header) = [{names}] AND coalesce(per.data_lines, 0) > 0
         AND coalesce(per.failed_lines, 0) = 0 AS passed
FROM h LEFT JOIN per USING (file_name, landed_at)
"""


CSV_FILE_AUDIT_SQL = _audit_sql()


def _parse_sql(deliveries: str, position: bool) -> str:
    """Parse the lines of the deliveries selected by ``deliveries`` (a CTE body over audit)."""
    from aerolake.schemas import FLIGHT_COLUMNS, INTEGER_COLUMNS

    cols = []
    for name, dtype in FLIGHT_COLUMNS:
        v = f"f[list_position(header, '{name}')]"
        missing = f"({v} IS NULL OR {v} IN ('', 'NA', 'NaN'))"
        if name in INTEGER_COLUMNS:
            t = dtype.simpleString().upper()
            cols.append(f"CASE WHEN {missing} THEN NULL ELSE TRY_CAST(TRY_CAST({v} AS DOUBLE) AS {t}) END AS {name}")
        elif dtype.simpleString() == "float":
            d = f"TRY_CAST({v} AS DOUBLE)"
            cols.append(f"CASE WHEN {missing} OR isnan({d}) THEN NULL ELSE {d}::FLOAT END AS {name}")
        else:
            cols.append(f"CASE WHEN {missing} THEN NULL ELSE {v} END AS {name}")
    audit = CSV_FILE_AUDIT_SQL.strip()
    pos = "row_number() OVER (ORDER BY file_name, landed_at, line_no)::BIGINT AS row_position, " if position else ""
    return f"""
WITH audit AS ({audit}),
chosen AS ({deliveries}),
l AS (SELECT file_name, landed_at, line_no, regexp_replace(line, '\\r$', '') AS line
      FROM flight_csv_lines JOIN chosen USING (file_name, landed_at)),
h AS (SELECT file_name, landed_at,
             list_transform(string_split(line, ','),
                            lambda x: lower(regexp_replace(x, '^"(.*)"$', '\\1'))) AS header
      FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.landed_at, l.line_no, h.header,
             list_transform(string_split(l.line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1'))
               AS f
      FROM l JOIN h USING (file_name, landed_at) WHERE l.line_no > 1),
p AS (SELECT {pos}{', '.join(cols)} FROM d)
SELECT * FROM p
"""


FLIGHTS_CSV_HEAD_SQL = (
    "SELECT * FROM ("
    + _parse_sql("SELECT file_name, landed_at FROM audit WHERE passed", position=True)
    + ") WHERE row_position <= 500000"
)

# Streamed ingest loads the first delivery of every file name, if it passes.
STREAM_CSV_INGEST_SQL = _parse_sql(
    "SELECT file_name, landed_at FROM audit "
    "QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at) = 1 AND passed",
    position=False,
)

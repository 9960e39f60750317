"""Reference SQL (DuckDB dialect) for jobs whose result SQL states directly.

Each text reads the delivered tables registered as views under their names
and returns the same rows as the job of the same name.  The texts live beside
the code of their jobs.
"""

from ..operators.calendar import CALENDAR_COVERAGE_SQL, DATE_DIM_SQL
from ..sources.landing import ROUTE_LANDING_FILES_SQL
from ..streaming.pipeline import PURGE_CONSUMED_RAW_SQL
from .queries import CAST_RENTAL_FIELDS_SQL, LATE_RENTAL_ARRIVALS_SQL, SPLIT_RENTAL_GPS_SQL

ORACLE_SQL: dict[str, str] = {
    "route_landing_files": ROUTE_LANDING_FILES_SQL,
    "build_date_dim": DATE_DIM_SQL,
    "calendar_coverage": CALENDAR_COVERAGE_SQL,
    "purge_consumed_raw": PURGE_CONSUMED_RAW_SQL,
    "split_rental_gps": SPLIT_RENTAL_GPS_SQL,
    "cast_rental_fields": CAST_RENTAL_FIELDS_SQL,
    "late_rental_arrivals": LATE_RENTAL_ARRIVALS_SQL,
}

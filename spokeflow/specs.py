"""Declarative description of the four delivered domains.

Each spec names the feed table, the natural key, the data columns in file
order (they bind by position), the type each column is validated to, the
columns tracked for Type 2 history and the columns carried into the dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LINEAGE = ("_load_id", "_loaded_at", "_source_file")


@dataclass(frozen=True)
class DomainSpec:
    name: str
    feed: str
    key: str
    columns: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()
    sk: str | None = None
    dim_columns: tuple[str, ...] = ()

    @property
    def expected_fields(self) -> int:
        return len(self.columns)


STATIONS = DomainSpec(
    name="stations",
    feed="station_feed",
    key="station_id",
    columns=("station_id", "station_name", "latitude", "longitude", "capacity",
             "neighborhood", "city_zone", "install_date", "status"),
    types={"latitude": "double", "longitude": "double", "capacity": "long",
           "install_date": "date"},
    tracked=("station_name", "capacity", "city_zone", "status"),
    sk="station_sk",
    dim_columns=("station_id", "station_name", "latitude", "longitude", "capacity",
                 "neighborhood", "city_zone", "install_date", "status"),
)

BIKES = DomainSpec(
    name="bikes",
    feed="bike_feed",
    key="bike_id",
    columns=("bike_id", "bike_type", "status", "purchase_date", "last_service_date",
             "odometer_km", "battery_level", "firmware_version"),
    types={"purchase_date": "date", "last_service_date": "date",
           "odometer_km": "double", "battery_level": "long"},
    tracked=("status", "battery_level", "odometer_km", "firmware_version"),
    sk="bike_sk",
    dim_columns=("bike_id", "bike_type", "status", "purchase_date", "last_service_date",
                 "odometer_km", "battery_level", "firmware_version"),
)

USERS = DomainSpec(
    name="users",
    feed="rider_feed",
    key="user_id",
    columns=("user_id", "customer_name", "dob", "gender", "email", "phone", "address",
             "city", "state", "region", "kyc_status", "registration_date", "is_student",
             "corporate_id"),
    types={"dob": "date", "registration_date": "date", "is_student": "bool"},
    tracked=("customer_name", "region", "kyc_status", "city"),
    sk="user_sk",
    dim_columns=("user_id", "customer_name", "dob", "gender", "email", "phone", "city",
                 "state", "region", "city_zone", "kyc_status", "registration_date",
                 "is_student", "corporate_id"),
)

RENTALS = DomainSpec(
    name="rentals",
    feed="rental_feed",
    key="rental_id",
    columns=("rental_id", "user_id", "bike_id", "start_station_id", "end_station_id",
             "start_time", "end_time", "duration_sec", "distance_km", "price", "plan_type",
             "channel", "device_info", "start_gps", "end_gps", "is_flagged"),
    types={"start_time": "timestamp", "end_time": "timestamp", "duration_sec": "long",
           "distance_km": "double", "price": "double", "is_flagged": "bool"},
)

DIMENSION_DOMAINS = (STATIONS, BIKES, USERS)
ALL_DOMAINS = (STATIONS, BIKES, USERS, RENTALS)
BY_NAME = {spec.name: spec for spec in ALL_DOMAINS}


def domain(name: str) -> DomainSpec:
    """The spec of a domain; an unknown name is an error."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown domain {name!r}; expected one of {sorted(BY_NAME)}") from None

"""Role-shaped views of personal data.

Administrators and the pipeline see everything; analysts see a partial email;
operations roles see hidden emails, the last four phone characters, no rental
GPS, and (for the regional roles) only their region's riders.  This shapes
results and exports; it is not access control on the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.masking import hidden_email, last_four_phone, partial_email

CLEAR_ROLES = ("sysadmin", "pipeline")
ANALYST = "analyst"
# Regional operations roles and the region each may see.
REGION_ROLES = {"operations_north": "North", "operations_south": "South",
                "operations_east": "East"}
GPS_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")


def role_region(role: str) -> str | None:
    return REGION_ROLES.get(role)


def mask_contacts(df: DataFrame, role: str, email: str = "email",
                  phone: str = "phone") -> DataFrame:
    if role in CLEAR_ROLES:
        return df
    cols = {}
    if email in df.columns:
        cols[email] = partial_email(F.col(email)) if role == ANALYST else hidden_email(F.col(email))
    if phone in df.columns and role != ANALYST:
        cols[phone] = last_four_phone(F.col(phone))
    return df.withColumns(cols) if cols else df


def mask_gps(df: DataFrame, role: str) -> DataFrame:
    if role in CLEAR_ROLES or role == ANALYST:
        return df
    return df.withColumns({c: F.lit(None).cast("double") for c in GPS_COLUMNS if c in df.columns})


def in_region(region_col: str, region: str):
    return F.lower(F.col(region_col)) == region.lower()


def riders_view(riders: DataFrame, role: str) -> DataFrame:
    """Rider rows as ``role`` may see them."""
    region = role_region(role)
    rows = riders.where(in_region("region", region)) if region else riders
    return mask_contacts(rows, role)


def rentals_view(rentals: DataFrame, riders: DataFrame, role: str) -> DataFrame:
    """Rental rows as ``role`` may see them; regional roles keep only rentals of
    their region's riders (a semi join, so a rider with many rentals is fine)."""
    region = role_region(role)
    rows = rentals
    if region:
        local = riders.where(in_region("region", region)).select("user_id")
        rows = rows.join(local, "user_id", "left_semi").select(*rentals.columns)
    return mask_gps(rows, role)


def fact_contacts_view(fact: DataFrame, dim_user: DataFrame, role: str) -> DataFrame:
    """Fact rows with the contact details of the rider version they point to."""
    region = role_region(role)
    users = dim_user.select("user_sk", F.col("region").alias("user_region"), "email", "phone")
    if region:
        users = users.where(in_region("user_region", region))
        joined = fact.join(users, "user_sk")
    else:
        joined = fact.join(users, "user_sk", "left")
    return mask_gps(mask_contacts(joined, role), role)

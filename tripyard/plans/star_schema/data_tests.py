"""Data quality tests for the star schema models."""

from tripyard.plans.star_schema.models import REVENUE_GRAIN
from tripyard.plans.star_schema.staging import SERVICE_TYPES
from tripyard.quality import checks
from tripyard.quality.checks import Check

_REQUIRED_TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "pickup_datetime",
    "total_amount",
)

REQUIRED_COLUMNS = {
    "payment_types": ("payment_type",),
    "stg_green": ("vendor_id", "pickup_datetime"),
    "stg_yellow": ("vendor_id", "pickup_datetime"),
    "stg_fhv": ("pickup_datetime",),
    "int_trips": _REQUIRED_TRIP_COLUMNS,
    "fct_trips": _REQUIRED_TRIP_COLUMNS,
    "dim_zones": ("location_id",),
    "dim_vendors": ("vendor_id",),
    "monthly_revenue": (
        *REVENUE_GRAIN,
        "revenue_monthly_total_amount",
        "total_monthly_trips",
    ),
}

PRIMARY_KEYS = {
    "payment_types": "payment_type",
    "int_trips": "trip_id",
    "fct_trips": "trip_id",
    "dim_zones": "location_id",
    "dim_vendors": "vendor_id",
}


def build_data_tests() -> list[Check]:
    """Return the star schema's 34 data tests."""
    services = list(SERVICE_TYPES.values())
    return [
        *(
            checks.not_null(model, column)
            for model, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(checks.unique(model, key) for model, key in PRIMARY_KEYS.items()),
        *(
            checks.accepted_values(model, "service_type", services)
            for model in ("int_trips", "fct_trips", "monthly_revenue")
        ),
        checks.relationships(
            "fct_trips", "pickup_location_id", "dim_zones", "location_id"
        ),
        checks.relationships(
            "fct_trips", "dropoff_location_id", "dim_zones", "location_id"
        ),
        checks.unique_combination("monthly_revenue", "grain", REVENUE_GRAIN),
    ]

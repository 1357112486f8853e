"""The delivery-records preset: which columns the cleaning steps touch and with what defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

from batchlens.functions.tokens import NULL_TOKENS


@dataclass(frozen=True)
class DeliverySpec:
    """Column names and fill values for cleaning delivery batches.

    ``defaults`` apply wherever their column exists, so a batch without a festival
    column keeps its other defaults.
    """

    id_columns: tuple[str, ...] = ("id", "delivery_person_id")
    id_filler: str = "unknown"
    age: str = "delivery_person_age"
    rating: str = "delivery_person_ratings"
    rating_precision: int = 10
    rating_scale: int = 2
    age_fallback: float = 30.0
    rating_fallback: float = 4.5
    defaults: dict[str, str] = field(
        default_factory=lambda: {
            "city": "Unknown",
            "road_traffic_density": "Unknown",
            "festival": "No",
            "festival17": "No",
            "festival19": "No",
        }
    )
    order_time: str = "time_orderd"
    order_time_filler: str = "Unknown"
    tokens: tuple[str, ...] = NULL_TOKENS
    # Labels and end dates of the reporting periods are derived from names like 2026Q1.
    period: str = "period"
    quarter: str = "quarter"
    # Column order of bronze and silver tables; columns a batch lacks are skipped.
    columns: tuple[str, ...] = (
        "id",
        "delivery_person_id",
        "delivery_person_age",
        "delivery_person_ratings",
        "restaurant_latitude",
        "restaurant_longitude",
        "delivery_location_latitude",
        "delivery_location_longitude",
        "order_date",
        "time_orderd",
        "time_order_picked",
        "weatherconditions",
        "road_traffic_density",
        "vehicle_condition",
        "type_of_order",
        "type_of_vehicle",
        "multiple_deliveries",
        "festival",
        "city",
        "time_taken",
        "customer_note",
    )
    # Declared types of raw columns for appends (consume-once ingestion); others are text.
    raw_types: dict[str, str] = field(
        default_factory=lambda: {
            "restaurant_latitude": "double",
            "restaurant_longitude": "double",
            "delivery_location_latitude": "double",
            "delivery_location_longitude": "double",
            "vehicle_condition": "int",
        }
    )
    # Quantile rank error of the imputation median; 0 means the exact lower median.
    median_relative_error: float = 0.0

    @property
    def median_fallbacks(self) -> dict[str, float]:
        return {self.age: self.age_fallback, self.rating: self.rating_fallback}


DELIVERIES = DeliverySpec()

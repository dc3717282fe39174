"""The flight data model: schemas and validation rules for each source table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

FLIGHT_SCHEMA: Schema = {
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "airline": "string",
    "flight_number": "string",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "string",
    "departure_time": "double",
    "departure_delay": "double",
    "taxi_out": "double",
    "wheels_off": "double",
    "scheduled_time": "double",
    "elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    "wheels_on": "double",
    "taxi_in": "double",
    "scheduled_arrival": "string",
    "arrival_time": "double",
    "arrival_delay": "double",
    "cancelled": "int",
    "cancellation_reason": "string",
    "air_system_delay": "double",
    "security_delay": "double",
    "airline_delay": "double",
    "late_aircraft_delay": "double",
    "weather_delay": "double",
}

DATE_PARTS = ("year", "month", "day")
ROUTE_COLUMNS = ("origin_airport", "destination_airport")
DELAY_CAUSE_COLUMNS = (
    "air_system_delay",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "security_delay",
)

# Columns that must be non-null for a flight to be loaded into each layer.
BRONZE_KEYS = (*DATE_PARTS, "airline", *ROUTE_COLUMNS)
SILVER_KEYS = (*DATE_PARTS, "airline", "origin_airport", "cancelled")
ALL_KEYS = (*BRONZE_KEYS, "cancelled")


@dataclass(frozen=True)
class SourceTable:
    """Schema and constraints for one of the three source tables in a delivery.

    Attributes:
        schema: the known columns; a file may omit some and add others.
        keys: columns that must be non-null in every record.
        also_required: additional columns that must be present but are nullable.
        widths: maximum string length per column, in characters, in the relational database.
        lookups: maps each foreign key column to the lookup table whose ``iata_code`` it must match.
    """

    name: str
    schema: Schema
    keys: tuple[str, ...]
    widths: Mapping[str, int]
    also_required: tuple[str, ...] = ()
    lookups: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def required(self) -> tuple[str, ...]:
        return self.keys + self.also_required


FLIGHTS = SourceTable(
    name="flights",
    schema={"record_id": "bigint", **FLIGHT_SCHEMA},
    keys=BRONZE_KEYS,
    widths={
        "airline": 10,
        "flight_number": 10,
        "tail_number": 10,
        "origin_airport": 10,
        "destination_airport": 10,
        "scheduled_departure": 10,
        "scheduled_arrival": 10,
        "cancellation_reason": 5,
    },
    lookups={
        "airline": "airlines",
        "origin_airport": "airports",
        "destination_airport": "airports",
    },
)
AIRLINES = SourceTable(
    name="airlines",
    schema={"iata_code": "string", "airline": "string"},
    keys=("iata_code", "airline"),
    widths={"iata_code": 10, "airline": 100},
)
AIRPORTS = SourceTable(
    name="airports",
    schema={
        "iata_code": "string",
        "airport": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    keys=("iata_code", "airport"),
    also_required=("city", "state", "country"),
    widths={"iata_code": 10, "airport": 200, "city": 100, "state": 50, "country": 50},
)
SOURCE_TABLES = (FLIGHTS, AIRLINES, AIRPORTS)

RAW_FLIGHTS: Schema = {
    "record_id": "bigint",
    **dict.fromkeys(FLIGHT_SCHEMA, "string"),
    "diverted": "string",
}
"""Flight records parsed into string fields, before casting and validation."""

LATE_FLIGHTS: Schema = {
    "record_id": "bigint",
    "batch_no": "int",
    "airline": "string",
    "flight_number": "string",
    "tail_number": "string",
    "year": "int",
    "month": "int",
    "day": "int",
    "destination_airport": "string",
    "origin_airport": "string",
    "scheduled_departure": "string",
    "cancelled": "int",
    "cancellation_reason": "string",
    "diverted": "int",
    "distance": "double",
    "arrival_delay": "double",
    "departure_delay": "double",
    "weather_delay": "double",
    "airline_delay": "double",
    "air_system_delay": "double",
    "late_aircraft_delay": "double",
    "security_delay": "double",
}
"""Typed but unvalidated flights that arrive in numbered batches after the main load."""

FILE_HEADERS: Schema = {
    "folder": "string",
    "file_name": "string",
    "header_line": "string",
}
"""The header line of each source file; null for a zero-byte file."""

"""Fixed input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(table_schema: StructType, *names: str) -> dict[str, DataType]:
    """Return the types of the named columns (all by default), for deriving one schema from another."""
    return {name: table_schema[name].dataType for name in names or table_schema.names}


# Hourly readings are keyed by city and timestamp only; mart keys also include the country.
HOUR_KEY = ("city", "recorded_at")
LOCATION_KEY = ("city", "country")
DAY_KEY = (*LOCATION_KEY, "record_date")

METRICS = ("temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh")
READING_VALUES = (*METRICS, "weather_code")

CITIES = schema(city=STRING, country=STRING, lat=DOUBLE, lon=DOUBLE)

RESPONSES = schema(
    response_id=LONG,
    city=STRING,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)

FEED = schema(message_id=LONG, city=STRING, received_at=TIMESTAMP, payload=STRING)

RAW_READINGS = schema(
    city=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    recorded_at=TIMESTAMP,
    temperature_c=FLOAT,
    humidity_pct=FLOAT,
    precipitation_mm=FLOAT,
    wind_speed_kmh=FLOAT,
    weather_code=INT,
    ingested_at=TIMESTAMP,
)

AUDIT_READINGS = schema(
    id=LONG,
    city=STRING,
    country=STRING,
    latitude=DecimalType(9, 6),
    longitude=DecimalType(9, 6),
    recorded_at=TIMESTAMP,
    temperature_c=DecimalType(5, 2),
    humidity_pct=DecimalType(5, 2),
    precipitation_mm=DecimalType(7, 3),
    wind_speed_kmh=DecimalType(7, 3),
    weather_code=INT,
    ingested_at=TIMESTAMP,
)

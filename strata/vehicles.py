"""The vehicle-telemetry preset: message schema and the column names the jobs use."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The twelve declared message fields and their types.
MESSAGE_SCHEMA = StructType(
    [
        StructField("vin", StringType()),
        StructField("manufacturer", StringType()),
        StructField("year", IntegerType()),
        StructField("model", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("velocity", IntegerType()),
        StructField("frontLeftDoorState", StringType()),
        StructField("wipersState", BooleanType()),
        StructField("gearPosition", StringType()),
        StructField("driverSeatbeltState", StringType()),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# Delivery columns that the feed adds to each landed message.
DELIVERY_FIELDS = ["batch_id", "batch_pos", "received_at"]

KEY = "vin"
EVENT_TIME = "timestamp"
ARRIVAL_TIME = "received_at"
SPEED = "velocity"
GEAR = "gearPosition"
MAKER = "manufacturer"
DOOR = "frontLeftDoorState"
WIPERS = "wipersState"

# Columns scanned by the injection report.
SCANNED_COLUMNS = ["vin", "manufacturer"]

# Arrival order of landed messages, used to break ties between equal event times.
ARRIVAL_ORDER = ["received_at", "batch_id", "batch_pos"]

ENTITY = "car"
BRONZE_TABLE = "bronze/car_bronze"
INTEGRITY_TABLE = "integrity/sql_injection_report"
SILVER_TABLE = "silver/car_silver"
LAST_STATE_TABLE = "gold/car_vin_last_state_gold"
FASTEST_TABLE = "gold/car_fastest_vehicles_gold"

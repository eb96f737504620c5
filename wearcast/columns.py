"""Column names and feature lists shared across the library."""

READING_ID = "reading_id"

# The label is 1 if the machine failed within 24 hours of the reading, else 0. The column is named
# TARGET in raw tables and LABEL in all operators.
TARGET = "failure_within_24h"
LABEL = "label"

SENSORS = (
    "vibration_rms",
    "temperature_motor",
    "current_phase_avg",
    "pressure_level",
    "rpm",
    "hours_since_maintenance",
    "ambient_temp",
    "rul_hours",
)

# Maps each engineered feature to the sensor it is derived from.
SOURCE_SENSOR = {
    "temp_relative": "temperature_motor",
    "vibration_per_rpm": "vibration_rms",
    "maintenance_stress": "hours_since_maintenance",
}
ENGINEERED_FEATURES = tuple(SOURCE_SENSOR)

NUMERIC_FEATURES = SENSORS + ENGINEERED_FEATURES
CATEGORICAL_FEATURES = ("machine_type", "operating_mode")
ALL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Excluded from model inputs: the first two identify a reading, and the others are known only after
# a failure, so they would leak the target.
DROPPED_COLUMNS = ("ts", "machine_id", "failure_type", "estimated_repair_cost")

MACHINE_TYPES = ("CNC", "Pump", "Compressor", "Robotic Arm")
OPERATING_MODES = ("idle", "normal", "peak")

"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Element-set text as it lands, one row per line.
TLE_LINES = _schema(
    ("line_id", LongType()), ("source_file", StringType()), ("line_no", LongType()),
    ("value", StringType()), ("landed_ts", TimestampType()))

#: Delivered state vectors.
EPHEMERIS = _schema(
    ("state_id", LongType()), ("norad_id", LongType()), ("epoch_ts", TimestampType()),
    ("x_km", DoubleType()), ("y_km", DoubleType()), ("z_km", DoubleType()),
    ("vx_km_s", DoubleType()), ("vy_km_s", DoubleType()), ("vz_km_s", DoubleType()),
    ("provider", StringType()), ("received_ts", TimestampType()))

#: Labelled encounters as training reads them (the nine event columns).
EVENTS = _schema(
    ("tca_jd", DoubleType()), ("miss_distance_km", DoubleType()), ("id_A", LongType()),
    ("id_B", LongType()), ("relative_velocity_km_s", DoubleType()),
    ("inclination_diff", DoubleType()), ("eccentricity_diff", DoubleType()),
    ("raan_diff", DoubleType()), ("is_high_risk", IntegerType()))

EVENT_COLUMNS = [f.name for f in EVENTS.fields]

#: Labelled encounters from earlier screening runs, with their report id.
ENCOUNTER_HISTORY = StructType([StructField("event_id", LongType(), True), *EVENTS.fields])

#: The four model inputs. Miss distance is never one: it defines the label.
FEATURE_COLUMNS = ["relative_velocity_km_s", "inclination_diff", "eccentricity_diff",
                   "raan_diff"]
LABEL_COLUMN = "is_high_risk"

#: The five-column catalog that downstream tools read.
CATALOG = _schema(
    ("name", StringType()), ("norad_id", LongType()), ("mean_motion", DoubleType()),
    ("line1", StringType()), ("line2", StringType()))

#: Alerts: events without the label, ranked by time, with the model's probability.
ALERTS = _schema(
    ("rank", LongType()), ("id_A", LongType()), ("id_B", LongType()), ("tca_jd", DoubleType()),
    ("miss_distance_km", DoubleType()), ("relative_velocity_km_s", DoubleType()),
    ("inclination_diff", DoubleType()), ("eccentricity_diff", DoubleType()),
    ("raan_diff", DoubleType()), ("probability", DoubleType()))

"""Valid values for each field, and expressions that validate or normalize them."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive valid range for each measurement.
VALID_RANGES = {
    "speed": (0, 250),
    "year": (1900, 2100),
    "temperature": (19, 35),
    "precipitation": (0, 25),
    "wind_speed": (0, 100),
    "humidity": (0, 100),
    "air_quality_index": (0, 500),
}
MAX_SPEED_KMH = VALID_RANGES["speed"][1]
MOVING_THRESHOLD_KMH = 1

# Maximum age of a device's weather record before it is considered stale.
WEATHER_MAX_AGE = timedelta(minutes=10)

# Labels exactly as devices send them. "Policy" and the all-clear "None" are literal strings in the payload.
WEATHER_CONDITIONS = ("Sunny", "Cloudy", "Rain")
INCIDENT_TYPES = ("Accident", "Fire", "Medical", "Policy")
REPORT_TYPES = (*INCIDENT_TYPES, "None")
STATUSES = ("Active", "Resolved")
VALID_LABELS = {
    "weather_condition": WEATHER_CONDITIONS,
    "type": REPORT_TYPES,
    "status": STATUSES,
}


def in_range(measure: str) -> Column:
    """Check whether the named measurement is within its valid range. False for NaN."""
    return F.col(measure).between(*VALID_RANGES[measure])


def plausible(measure: str) -> Column:
    """Return the named measurement, or null if it is out of range."""
    return F.when(in_range(measure), F.col(measure))


def is_moving() -> Column:
    """Check whether `speed` is valid and at or above the moving threshold."""
    return F.col("speed").between(MOVING_THRESHOLD_KMH, MAX_SPEED_KMH)


def tidy(text: str) -> Column:
    """Trim and lowercase the named column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def is_incident() -> Column:
    """Check whether a report's `type` is an incident rather than an all-clear."""
    return F.col("type").isin(*INCIDENT_TYPES)


def is_active_incident() -> Column:
    return is_incident() & (F.col("status") == "Active")

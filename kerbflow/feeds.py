"""Central registry of feeds, topics and schemas, shared by producers and the ingestion job."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Feed:
    """A record type with its topic and landing schema."""

    name: str
    topic: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_SHARED_FIELDS = _fields(
    id=_TEXT, device_id=_TEXT, timestamp=TimestampType(), location=_TEXT
)
SHARED_COLUMNS = tuple(field.name for field in _SHARED_FIELDS)
# Columns that a record must have to pass validation.
REQUIRED_COLUMNS = ("id", "device_id", "timestamp")


def _feed(name: str, **field_types: DataType) -> Feed:
    return Feed(
        name, f"{name}_data", StructType(_SHARED_FIELDS + _fields(**field_types))
    )


# Feed-specific fields that devices send, appended to the shared fields. All fields are nullable.
VEHICLE = _feed(
    "vehicle",
    speed=_DOUBLE,
    direction=_TEXT,
    make=_TEXT,
    model=_TEXT,
    year=_INT,
    fuel_type=_TEXT,
)
GPS = _feed("gps", speed=_DOUBLE, direction=_TEXT, vehicle_type=_TEXT)
TRAFFIC = _feed("traffic", camera_id=_TEXT, snapshot=_TEXT)
WEATHER = _feed(
    "weather",
    temperature=_DOUBLE,
    weather_condition=_TEXT,
    precipitation=_DOUBLE,
    wind_speed=_DOUBLE,
    humidity=_INT,
    air_quality_index=_DOUBLE,
)
EMERGENCY = _feed(
    "emergency", incident_id=_TEXT, status=_TEXT, type=_TEXT, description=_TEXT
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)


def select_feeds(
    names: Iterable[str] | None = None, topics: Mapping[str, str] | None = None
) -> list[Feed]:
    """Return the named feeds (all by default), applying any feed-to-topic overrides in `topics`."""
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    names = list(dict.fromkeys(feeds_by_name if names is None else names))
    topics = topics or {}
    if unknown := {*names, *topics} - set(feeds_by_name):
        raise ValueError(
            f"unknown feeds {sorted(unknown)}; choose from {list(feeds_by_name)}"
        )
    feeds = [
        replace(feeds_by_name[name], topic=topics.get(name, feeds_by_name[name].topic))
        for name in names
    ]
    if len({feed.topic for feed in feeds}) < len(feeds):
        raise ValueError("every feed needs a topic of its own")
    return feeds


def combined_schema(feeds: Sequence[Feed] = FEEDS) -> StructType:
    """Merge the feed schemas, deduplicating fields by name. Same-named fields have the same type in all feeds."""
    return StructType(
        list({field.name: field for feed in feeds for field in feed.schema}.values())
    )

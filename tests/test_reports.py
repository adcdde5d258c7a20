"""Tests for traffic jams, published trip counts and zone charges, using synthetic data and hand-computed results."""

from datetime import date

from kerbflow.feeds import VEHICLE
from kerbflow.plans.jams import find_jams
from kerbflow.plans.release import find_chargeable_days, generalise_trips
from kerbflow.sources.tables import GEOFENCE_SCHEMA
from tests.support import assert_same_rows, at, records


def test_find_jams_merges_adjacent_cells_and_ignores_single_slow_vehicle(spark):
    def make_readings(location, minutes, speed, devices):
        return [
            {
                "device_id": name,
                "timestamp": at(minutes),
                "location": location,
                "speed": speed,
            }
            for name in devices
        ]

    origin = "[15.505,107.805]"
    adjacent = "[15.515,107.805]"
    distant = "[15.605,107.805]"
    free_flow = [
        row
        for location in (origin, adjacent, distant)
        for row in make_readings(location, 600, 50.0, "ab")
    ]
    slow = (
        make_readings(origin, 0, 10.0, "ab")
        + make_readings(adjacent, 30, 10.0, "ab")
        + make_readings(distant, 0, 5.0, "aaa")
    )
    jams = find_jams(records(spark, VEHICLE, free_flow + slow))
    assert_same_rows(jams, [(1550, 10780, at(0), at(60), 2, 4, 10.0, 1 / 3)])


def test_generalise_trips_normalises_device_ids_before_counting(spark):
    columns = [
        "device_id",
        "start_time",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
    ]
    rows = [
        (device, at(), 1.0, 2.0, 3.0, 4.0)
        for device in ("veh-1", "VEH-1", " veh-1", " ")
    ]
    rows += [(device, at(), 5.0, 6.0, 7.0, 8.0) for device in "abc"]
    assert_same_rows(
        generalise_trips(spark.createDataFrame(rows, columns)),
        [(100, 1, at(), 500, 600, 700, 800, 3, 3), (*[None] * 7, 4, 1)],
    )


def test_devices_are_charged_once_per_day_and_suspected_shared_ids_are_flagged(spark):
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    geofences = spark.createDataFrame(
        [(1, None, "low_emission", None, ring)], GEOFENCE_SCHEMA
    )
    readings = [("old", minute, "Diesel", 2015) for minute in (0, 1)] + [
        ("once", 0, "Diesel", 2015)
    ]
    readings += [
        ("shared", minute, fuel, 2010)
        for minute, fuel in enumerate(["Petrol", "Diesel"] * 2)
    ]
    readings += [("new", minute, "Petrol", 2020) for minute in (0, 1)]
    rows = [
        {
            "device_id": device,
            "timestamp": at(minute),
            "location": "[0.2,0.2]",
            "fuel_type": fuel,
            "year": year,
        }
        for device, minute, fuel, year in readings
    ]
    assert_same_rows(
        find_chargeable_days(records(spark, VEHICLE, rows), geofences),
        [
            (1, date(2025, 3, 10), "old", "diesel", 2015, at(0), at(1), False),
            (1, date(2025, 3, 10), "shared", "petrol", 2010, at(0), at(3), True),
        ],
    )

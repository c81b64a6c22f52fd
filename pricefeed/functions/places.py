"""Coordinates, postal areas and road types."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# The feed encodes coordinates as plain decimal numbers in units of 1/100,000 degree.
COORDINATE_FORMAT = r"\A-?\d+(?:\.\d+)?\z"
COORDINATE_UNITS_PER_DEGREE = 100_000

POSTCODE_FORMAT = r"\A\d{5}\z"


def parse_degrees(text: Column) -> Column:
    return F.when(
        text.rlike(COORDINATE_FORMAT),
        text.try_cast("double") / COORDINATE_UNITS_PER_DEGREE,
    )


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the feed's sentinel for an unknown location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centred x, y and z in kilometres, avoiding discontinuities at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def is_within_distance(point: Column, other: Column, great_circle_km: float) -> Column:
    deltas = (point[axis] - other[axis] for axis in AXES)
    return sum(delta * delta for delta in deltas) <= chord_km(great_circle_km) ** 2


def encode_grid_cell(indices: Iterable[Column], width_km: float) -> Column:
    """Encode integer `indices` as a single cell ID in a 3D grid that encloses the Earth."""
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / width_km) + 4
    cell_id = F.lit(0)
    for index in indices:
        cell_id = cell_id * cells_per_axis + index
    return cell_id


def get_grid_cell_id(point: Column, width_km: float) -> Column:
    return encode_grid_cell(
        (F.floor(point[axis] / width_km) for axis in AXES), width_km
    )


def postal_area(postcode: Column) -> Column:
    """Return the first two digits of a five-digit postcode, or null for any other input."""
    return F.when(postcode.rlike(POSTCODE_FORMAT), F.substring(postcode, 1, 2))


def road_type(code: Column) -> Column:
    return F.when(code == "A", "motorway").when(code == "R", "other")

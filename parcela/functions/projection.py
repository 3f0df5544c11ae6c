"""Map projections as column expressions: degrees, Web Mercator, and the UTM grids.

A system is named by its EPSG code, in a column, so that rows may differ:
EPSG:4326 (longitude and latitude in degrees), EPSG:3857, EPSG:32601 to 32660
(UTM north) and EPSG:32701 to 32760 (UTM south), all on WGS 84.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcela.functions.geometry import LONLAT_CRS, WEB_MERCATOR_CRS, lat_to_mercator, lon_to_mercator, mercator_to_lat, mercator_to_lon

# WGS 84 ellipsoid, its third flattening and eccentricity.
_AXIS, _FLATTENING = 6378137.0, 1 / 298.257223563
_N = _FLATTENING / (2 - _FLATTENING)
_E = math.sqrt(_FLATTENING * (2 - _FLATTENING))
# Scale on the central meridian and false origin of every UTM zone, in metres.
_SCALE, _EASTING, _SOUTHERN_NORTHING = 0.9996, 500_000.0, 10_000_000.0
_RADIUS = _SCALE * _AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Krüger's series for the transverse Mercator projection and its inverse, to
# the fourth power of the third flattening (less than a micrometre off).
_FORWARD = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it appears."""
    return F.get(F.transform(F.array(value), use), 0)


def _series(point: Column, terms: tuple[float, ...], sign: int) -> Column:
    """``point`` (x east, y north) with the series added or, for the inverse, taken off."""

    def moved(p: Column) -> Column:
        east, north = p["x"], p["y"]
        for k, term in enumerate(terms, start=1):
            a, b = 2 * k * p["y"], 2 * k * p["x"]
            east, north = east + sign * term * F.cos(a) * F.sinh(b), north + sign * term * F.sin(a) * F.cosh(b)
        return _point(east, north)

    return _with(point, moved)


def _zone(crs: Column) -> Column:
    """Number of the UTM zone that ``crs`` names; null for other systems."""
    number = F.regexp_extract(crs, "^EPSG:32[67]([0-9]{2})$", 1)
    return F.when(number.between("01", "60"), number.cast("int"))


def _meridian(crs: Column) -> Column:
    return 6.0 * _zone(crs) - 183.0


def _northing(crs: Column) -> Column:
    return F.when(crs.startswith("EPSG:327"), F.lit(_SOUTHERN_NORTHING)).otherwise(0.0)


def _to_utm(lon: Column, lat: Column, crs: Column) -> Column:
    sine = F.sin(F.radians(lat))
    conformal = F.sinh(F.atanh(sine) - _E * F.atanh(_E * sine))

    def sphere(p: Column) -> Column:
        apart, c = p["x"], p["y"]
        return _point(F.asinh(F.sin(apart) / F.sqrt(c * c + F.cos(apart) * F.cos(apart))), F.atan2(c, F.cos(apart)))

    flat = _series(_with(_point(F.radians(lon - _meridian(crs)), conformal), sphere), _FORWARD, 1)
    return _with(flat, lambda p: _point(_EASTING + _RADIUS * p["x"], _northing(crs) + _RADIUS * p["y"]))


def _from_utm(x: Column, y: Column, crs: Column) -> Column:
    def ellipsoid(p: Column) -> Column:
        east, north = p["x"], p["y"]
        conformal = F.asinh(F.sin(north) / F.sqrt(F.sinh(east) * F.sinh(east) + F.cos(north) * F.cos(north)))
        # Each step leaves a hundred and fiftieth of the latitude's error.
        latitude = F.aggregate(
            F.array_repeat(conformal, 8), F.lit(0.0), lambda lat, c: 2.0 * F.atan(F.exp(c + _E * F.atanh(_E * F.sin(lat)))) - math.pi / 2
        )
        return _point(_meridian(crs) + F.degrees(F.atan2(F.sinh(east), F.cos(north))), F.degrees(latitude))

    return _with(_series(_point((x - _EASTING) / _RADIUS, (y - _northing(crs)) / _RADIUS), _INVERSE, -1), ellipsoid)


def _unsupported(crs: Column) -> Column:
    return F.raise_error(F.concat(F.lit("unsupported CRS: "), F.coalesce(crs, F.lit("NULL"))))


def to_degrees(x: Column, y: Column, crs: Column) -> Column:
    """Longitude and latitude (a struct of x and y) of a point in ``crs``; unknown systems raise."""
    return (
        F.when(crs.isin(*LONLAT_CRS), _point(x, y))
        .when(crs.isin(*WEB_MERCATOR_CRS), _point(mercator_to_lon(x), mercator_to_lat(y)))
        .when(_zone(crs).isNotNull(), _from_utm(x, y, crs))
        .otherwise(_unsupported(crs))
    )


def from_degrees(lon: Column, lat: Column, crs: Column) -> Column:
    """Position in ``crs`` (a struct of x and y) of a longitude and latitude; unknown systems raise."""
    return (
        F.when(crs.isin(*LONLAT_CRS), _point(lon, lat))
        .when(crs.isin(*WEB_MERCATOR_CRS), _point(lon_to_mercator(lon), lat_to_mercator(lat)))
        .when(_zone(crs).isNotNull(), _to_utm(lon, lat, crs))
        .otherwise(_unsupported(crs))
    )


def reproject_parts(parts: Column, source: Column, target: Column) -> Column:
    """A multipolygon's vertices in another system; edges stay straight between them."""

    def moved(point: Column) -> Column:
        return _with(to_degrees(point["x"], point["y"], source), lambda degrees: from_degrees(degrees["x"], degrees["y"], target))

    rings = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, moved)))
    return F.when(source == target, parts).otherwise(rings)

"""Polygon layers: decode district WKB and postal GeoJSON into zone tables.

A zone table has one row per feature:

* ``zone_order`` bigint - position in the source layer; the lowest wins on overlap
* ``label``      string - the value a lookup returns (NULL allowed)
* ``parts``      array<array<array<struct<x, y>>>> - polygons -> rings -> points,
  in lon/lat degrees

Layers are small and fixed in size (tens to thousands of features), so WKB
decoding runs as a vectorized Pandas UDF per feature, never per order.
GeoJSON is parsed with Spark's own JSON functions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions import wkb as wkb_codec
from parcela.functions.projection import reproject_parts

_COORDS_4 = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
_COORDS_3 = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))


@F.pandas_udf(T.StringType())
def wkb_to_coordinates_json(wkb: pd.Series) -> pd.Series:
    """WKB bytes -> MultiPolygon coordinate text ``[[[[x, y], ...]]]``.

    Python's float repr round-trips, so Spark's JSON reader gets the exact
    stored doubles back.
    """
    return wkb.map(lambda b: None if b is None else wkb_codec.polygons_json(bytes(b)))


def _coords_to_parts(coords: Column) -> Column:
    return F.transform(
        coords,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))),
        ),
    )


def geoparquet_metadata(spark: SparkSession, path: str) -> dict:
    """The ``geo`` footer metadata of a GeoParquet file, or {} where it has none.

    Reads the footer of one file (metadata, not rows) through Hadoop's file
    systems, so any path that Spark reads will do.  Of a folder, the first
    Parquet file speaks for all.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(conf)
    if fs.getFileStatus(file).isDirectory():
        inside = sorted(s.getPath().toString() for s in fs.listStatus(file) if s.getPath().getName().endswith(".parquet"))
        if not inside:
            return {}
        file = jvm.org.apache.hadoop.fs.Path(inside[0])
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
    try:
        return json.loads(reader.getFooter().getFileMetaData().getKeyValueMetaData().get("geo") or "{}")
    finally:
        reader.close()


def district_geometry_column(spark: SparkSession, path: str, default: str = "geometry") -> str:
    """Geometry column named by a GeoParquet footer; rejects a non lon/lat CRS.

    GeoParquet's default CRS is OGC:CRS84 (lon/lat).  A declared CRS other
    than lon/lat degrees raises, since district WKB is used unconverted.
    """
    geo = geoparquet_metadata(spark, path)
    column = geo.get("primary_column", default)
    crs = (geo.get("columns", {}).get(column, {}) or {}).get("crs")
    if crs is not None:
        ident = crs.get("id", {}) if isinstance(crs, dict) else {}
        name = f"{ident.get('authority', '')}:{ident.get('code', '')}" if ident else str(crs)
        if name not in ("OGC:CRS84", "EPSG:4326"):
            raise ValueError(f"district layer CRS {name} is not longitude/latitude degrees")
    return column


def read_district_layer(raw: DataFrame, order_col="feature_index", label_col="identificacion", geometry_col="geometry") -> DataFrame:
    """District layer (WKB, lon/lat) -> zone table."""
    coords = F.from_json(wkb_to_coordinates_json(F.col(geometry_col)), _COORDS_4)
    return raw.select(
        F.col(order_col).cast("bigint").alias("zone_order"),
        F.col(label_col).cast("string").alias("label"),
        _coords_to_parts(coords).alias("parts"),
    )


def parse_geojson_geometry(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text -> multipolygon parts (any CRS).

    The coordinate depth differs by type, so the coordinates are read back
    as raw JSON text and parsed with the matching array type.  Any other
    geometry type raises.
    """
    gtype = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    as_multi = (
        F.when(gtype == "MultiPolygon", F.from_json(coords, _COORDS_4))
        .when(gtype == "Polygon", F.array(F.from_json(coords, _COORDS_3)))
        .otherwise(F.raise_error(F.concat(F.lit("not a Polygon or MultiPolygon: "), F.coalesce(gtype, F.lit("NULL")))))
    )
    return _coords_to_parts(as_multi)


def read_postal_layer(raw: DataFrame, order_col="feature_index", label_col="codigo_postal", geometry_col="geometry", crs_col="crs", target="EPSG:4326") -> DataFrame:
    """Postal layer (GeoJSON text in the row's CRS) -> zone table in degrees, or in another system."""
    parts = parse_geojson_geometry(F.col(geometry_col))
    return raw.select(
        F.col(order_col).cast("bigint").alias("zone_order"),
        F.col(label_col).cast("string").alias("label"),
        reproject_parts(parts, F.col(crs_col), F.lit(target)).alias("parts"),
    )


def converted_layer(layer: DataFrame, source: str, target: str) -> DataFrame:
    """A zone table in another system, both named by their EPSG codes."""
    return layer.withColumn("parts", reproject_parts(F.col("parts"), F.lit(source), F.lit(target)))


def layer_vertices(layer: DataFrame) -> DataFrame:
    """One row per stored vertex, with its place in the feature, part and ring."""
    found = layer.select("zone_order", F.posexplode("parts").alias("part", "rings"))
    found = found.select("zone_order", "part", F.posexplode("rings").alias("ring", "points"))
    found = found.select("zone_order", "part", "ring", F.posexplode("points").alias("vertex", "point"))
    return found.select(F.col("zone_order").alias("feature_index"), "part", "ring", "vertex", "point.x", "point.y")


def layer_summary(zones: DataFrame) -> DataFrame:
    """Shape counts and bounding box of every feature of a zone table."""
    rings = F.flatten(F.col("parts"))
    points = F.flatten(rings)
    xs = F.transform(points, lambda p: p["x"])
    ys = F.transform(points, lambda p: p["y"])
    return zones.select(
        "zone_order",
        "label",
        F.size("parts").cast("int").alias("parts"),
        F.size(rings).cast("int").alias("rings"),
        F.size(points).cast("int").alias("vertices"),
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
    )


def zone_layer_checks(zones: DataFrame, layer: str) -> DataFrame:
    """Per-feature defect checks of a zone table (closure, ring size, labels)."""
    from pyspark.sql import Window

    rings = F.flatten(F.col("parts"))
    closed = F.forall(
        rings,
        lambda r: (F.size(r) > 0)
        & (F.get(r, 0)["x"] == F.get(r, F.size(r) - 1)["x"])
        & (F.get(r, 0)["y"] == F.get(r, F.size(r) - 1)["y"]),
    )
    per_label = Window.partitionBy("label")
    labelled = F.col("label").isNotNull() & (F.length(F.trim(F.regexp_replace("label", r"\s", " "))) > 0)
    return zones.select(
        F.lit(layer).alias("layer"),
        F.col("zone_order"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
        F.array_min(F.transform(rings, F.size)).cast("int").alias("min_ring_points"),
        labelled.alias("labelled"),
        (F.col("label").isNotNull() & (F.count(F.lit(1)).over(per_label) > 1)).alias("duplicate_label"),
    )

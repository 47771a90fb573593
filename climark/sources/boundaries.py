"""GeoJSON boundary layers as one row per area, keyed by ``properties.code``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climark.plans import storage

# The geometry is declared a string: the JSON reader then keeps each
# geometry object as its JSON text, so Polygons and MultiPolygons mix.
FEATURES_SCHEMA = (
    "struct<features: array<struct<properties: struct<code: string, nom: string>, geometry: string>>>"
)


def features(layers: DataFrame) -> DataFrame:
    """Explode ``(layer, geojson)`` collections into ``(layer, code, nom, geometry_type, geometry)``."""
    parsed = layers.select("layer", F.from_json("geojson", FEATURES_SCHEMA).alias("fc"))
    return (
        parsed.select("layer", F.explode("fc.features").alias("f"))
        .select(
            "layer",
            F.col("f.properties.code").alias("code"),
            F.col("f.properties.nom").alias("nom"),
            F.get_json_object("f.geometry", "$.type").alias("geometry_type"),
            F.col("f.geometry").alias("geometry"),
        )
    )


def scan_boundaries(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read GeoJSON files (one FeatureCollection each) as rows of one layer."""
    raw = spark.read.option("wholetext", True).text(path)
    return features(raw.select(F.lit(layer).alias("layer"), F.col("value").alias("geojson")))


def scan_boundary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files ``<layer>.geojson`` of a folder, one layer each."""
    names = [n for n in storage.list_files(spark, folder) if n.endswith(".geojson")]
    if not names:
        raise FileNotFoundError(f"no GeoJSON file in {folder}")
    layers = [scan_boundaries(spark, f"{folder.rstrip('/')}/{n}", n.removesuffix(".geojson")) for n in names]
    return reduce(DataFrame.unionByName, layers)

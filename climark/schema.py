"""Explicit schemas of every stored dataset.

Nothing is ever inferred: inference would turn station ids such as
``01000001`` and department partitions such as ``01`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.LongType()),
    ("num_poste", T.StringType()),
    ("nom_station", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("date", T.DateType()),
    ("annee", T.IntegerType()),
    ("mois", T.IntegerType()),
    ("temp_moyenne", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("precipitation", T.DoubleType()),
    ("duree_gel", T.DoubleType()),
    ("vent_moyen", T.DoubleType()),
    ("departement", T.StringType()),
)

TYPED = T.StructType([T.StructField(n, t, True) for n, t in OBSERVATION_FIELDS])
TYPED_COLUMNS: list[str] = [n for n, _ in OBSERVATION_FIELDS]

CLEAN = T.StructType(TYPED.fields + [T.StructField("data_quality", T.StringType(), True)])
CLEAN_COLUMNS: list[str] = TYPED_COLUMNS + ["data_quality"]

MEASURES: list[str] = [
    "temp_moyenne", "temp_max", "temp_min", "precipitation", "duree_gel", "vent_moyen",
]

ANNUAL = T.StructType([
    T.StructField("num_poste", T.StringType()),
    T.StructField("nom_station", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("temp_moy_annuelle", T.DoubleType()),
    T.StructField("temp_max_annuelle", T.DoubleType()),
    T.StructField("temp_min_annuelle", T.DoubleType()),
    T.StructField("precipitations_totales", T.DoubleType()),
    T.StructField("vent_moyen_annuel", T.DoubleType()),
    T.StructField("jours_gel", T.LongType()),
])
ANNUAL_KEYS: list[str] = ["num_poste", "nom_station", "lat", "lon", "annee"]

DAILY_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DELIVERED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("departement", T.StringType()),
    T.StructField("compressed", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_lines", T.LongType()),
])

DEPT_REGIONS = T.StructType([
    T.StructField("departement", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

GEO_LAYERS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("geojson", T.StringType()),
])

PARSED_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in TYPED.fields if f.name != "id"]
)

REPORT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.StringType()),
])

STATION_SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("num_poste", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "station_sites": STATION_SITES,
    "station_days": TYPED,
    "daily_lines": DAILY_LINES,
    "delivered_files": DELIVERED_FILES,
    "dept_regions": DEPT_REGIONS,
    "geo_layers": GEO_LAYERS,
}

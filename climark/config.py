"""Fixed parameters of the observation model and of the cleaning rules.

Every value here is a default: operators take it as an argument, so a
caller can vary thresholds, tokens or headers without editing code.
"""

from __future__ import annotations

# Inclusive plausibility range of each checked measure, in rule order.
# duree_gel has no rule.
DEFAULT_BOUNDS: dict[str, tuple[float, float]] = {
    "temp_min": (-40.0, 40.0),
    "temp_max": (-30.0, 50.0),
    "temp_moyenne": (-35.0, 45.0),
    "precipitation": (0.0, 500.0),
    "vent_moyen": (0.0, 100.0),
}

# The four core measures: a row with none of them carries no observation,
# and a row with all of them is flagged complete.
CORE_MEASURES: tuple[str, ...] = ("temp_moyenne", "temp_max", "temp_min", "precipitation")

# All six measures, in the order the missing-value report lists them,
# with the report's short metric name.
MISSING_RATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("pct_tm", "temp_moyenne"),
    ("pct_tx", "temp_max"),
    ("pct_tn", "temp_min"),
    ("pct_rr", "precipitation"),
    ("pct_ffm", "vent_moyen"),
    ("pct_dg", "duree_gel"),
)

# Field texts that mean "no value" in delivered files: the network's own
# markers (empty, mq, MQ, NaN) plus the usual spreadsheet null words.
MISSING_TOKENS: tuple[str, ...] = (
    "", "mq", "MQ", "NaN", "NA", "N/A", "NULL", "null", "nan", "None",
)

# Delivered-file header -> observation column.  AAAAMMJJ is the date and the
# only required field.
HEADER_COLUMNS: dict[str, str] = {
    "NUM_POSTE": "num_poste",
    "NOM_USUEL": "nom_station",
    "LAT": "lat",
    "LON": "lon",
    "ALTI": "altitude",
    "AAAAMMJJ": "date",
    "TM": "temp_moyenne",
    "TX": "temp_max",
    "TN": "temp_min",
    "RR": "precipitation",
    "DG": "duree_gel",
    "FFM": "vent_moyen",
}
DATE_HEADER = "AAAAMMJJ"
TEXT_HEADERS: tuple[str, ...] = ("NUM_POSTE", "NOM_USUEL")
NUMBER_HEADERS: tuple[str, ...] = ("LAT", "LON", "ALTI", "TM", "TX", "TN", "RR", "DG", "FFM")

# Widths the stored table accepts for its two text columns.
MAX_NUM_POSTE_LENGTH = 10
MAX_NOM_STATION_LENGTH = 100

# The standard choice of departments, in loading order.
STANDARD_DEPARTMENTS: tuple[str, ...] = ("01", "06", "13", "33", "59", "67", "69", "75")

# Dashboard conventions: lowland stations only, a 35 degree hot day,
# a 500 mm drought line and the chart sizes.
LOWLAND_MAX_ALTITUDE = 500.0
HOT_DAY_THRESHOLD = 35.0
DROUGHT_MM = 500.0
WARMEST_STATIONS_N = 20
HOTTEST_YEARS_N = 10
WETTEST_STATIONS_N = 10
WARMING_TREND_MIN_YEARS = 10

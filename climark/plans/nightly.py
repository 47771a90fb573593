"""Clean, summarise, report, reorganise and publish: the stored-table jobs.

Each job reads its input, writes its outputs as new committed versions under
an output root, and returns what it wrote, read back from storage.  Inputs
are never modified; the written tables cut the lineage for later readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climark.config import DEFAULT_BOUNDS
from climark.operators import climate
from climark.operators.annual import annual_summary
from climark.operators.cleaning import cleaning_audit, correct_observations, correction_counts, first_observations
from climark.operators.dashboard import dashboard_charts, dashboard_cube
from climark.operators.geo import map_features
from climark.operators.quality import quality_report
from climark.plans import storage
from climark.schema import ANNUAL, CLEAN, REPORT, TYPED

# Physical order of stored observation tables: partitioned by department,
# then clustered by year, station and day, so Parquet statistics let year
# filters and station/date lookups skip most row groups.
CLUSTER_COLUMNS = ["annee", "num_poste", "date"]

# Dashboard chart jobs submitted at the same time.
CHART_JOBS = 4


def write_clustered(df: DataFrame, table: storage.VersionedTable) -> str:
    """Write observation rows partitioned by department and clustered for lookups.

    Range partitioning on department, year, station and day balances the
    write tasks by sampled key ranges, so a department or station holding a
    large share of the rows is spread over many tasks.
    """
    ordered = df.repartitionByRange("departement", *CLUSTER_COLUMNS).sortWithinPartitions(
        "departement", *CLUSTER_COLUMNS
    )
    return table.write(ordered, partition_by=["departement"])


def report_text(report: DataFrame) -> str:
    """The report as UTF-8 text, one ``section metric: value`` line per row.

    The report holds a few dozen rows, so it is gathered to build the text.
    """
    lines = ["position\tsection\tmetric\tvalue"]
    for r in report.orderBy("position").collect():
        value = "null" if r.value is None else r.value
        lines.append(f"{r.position}\t{r.section}\t{r.metric}\t{value}")
    return "\n".join(lines) + "\n"


class CleanJob:
    """Clean a typed table and publish clean rows, annual summary, report and audit."""

    def __init__(self, spark: SparkSession, root: str, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bounds = bounds
        self.clean = storage.VersionedTable(spark, f"{self.root}/clean")
        self.annual = storage.VersionedTable(spark, f"{self.root}/annual")
        self.report = storage.VersionedTable(spark, f"{self.root}/report")
        self.audit = storage.VersionedTable(spark, f"{self.root}/audit")

    def first_observations(self, typed: DataFrame) -> DataFrame:
        """The rows that cleaning keeps, written once so that every output shares one de-duplication."""
        path = f"{self.root}/kept/{uuid.uuid4().hex}"
        first_observations(typed).write.parquet(path)
        return self.spark.read.schema(TYPED).parquet(path)

    def run(self, typed: DataFrame, with_audit: bool = True) -> DataFrame:
        """Publish the clean table and what derives from it; return the stored clean rows."""
        kept = self.first_observations(typed)
        write_clustered(correct_observations(kept, self.bounds), self.clean)
        clean = self.clean.read(CLEAN)
        self.annual.write(annual_summary(clean))
        self.write_report(typed, kept, clean)
        if with_audit:
            self.audit.write(cleaning_audit(typed, self.bounds, kept))
        return clean

    def write_report(self, typed: DataFrame, kept: DataFrame, clean: DataFrame) -> DataFrame:
        """Write the quality report as a table and as a UTF-8 text file."""
        rep = quality_report(typed, clean, self.bounds, correction_counts(typed, self.bounds, kept))
        path = self.report.write(rep.coalesce(1))
        stored = self.spark.read.schema(REPORT).parquet(path)
        storage.write_text(self.spark, f"{path}.txt", report_text(stored))
        return stored


def refresh_annual(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Replace the stored annual summary whole with one computed from ``rows``."""
    table = storage.VersionedTable(spark, root)
    table.write(annual_summary(rows))
    return table.read(ANNUAL)


def reorganize(spark: SparkSession, typed: DataFrame, root: str) -> DataFrame:
    """Rewrite typed rows, unchanged, in the clustered layout.

    The new layout is a new version: it replaces the old one only once its
    write has committed.
    """
    table = storage.VersionedTable(spark, root)
    write_clustered(typed, table)
    return table.read(TYPED)


def write_quarantine(spark: SparkSession, rejected: DataFrame, root: str) -> DataFrame:
    """Store rejected lines with their reason."""
    table = storage.VersionedTable(spark, root)
    table.write(rejected)
    return spark.read.parquet(table.current_path())


def publish_dashboard(
    spark: SparkSession,
    clean: DataFrame,
    lookup: DataFrame,
    boundaries: DataFrame,
    root: str,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Publish one dataset per chart for a year set; return ``(chart, path, rows)``.

    The daily rows are read once, into a cube of monthly sums that is stored
    beside the charts.  Every chart is a small aggregate of it, written as its own version.
    """
    sums = storage.VersionedTable(spark, f"{root.rstrip('/')}/cube")
    cube = spark.read.parquet(sums.write(dashboard_cube(climate.lowland(clean, years))))

    def publish(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        chart, df = item
        table = storage.VersionedTable(spark, f"{root.rstrip('/')}/{chart}")
        path = table.write(df)
        return chart, path, spark.read.parquet(path).count()

    # Chart jobs are independent and small: submitting a few at once keeps the
    # cluster busy between one job's stages.
    with ThreadPoolExecutor(max_workers=CHART_JOBS) as pool:
        index = list(pool.map(publish, dashboard_charts(cube, lookup, boundaries).items()))
    return spark.createDataFrame(index, "chart string, path string, rows long")


def publish_map_layers(spark: SparkSession, layers: DataFrame, root: str) -> DataFrame:
    """Write each layer as a GeoJSON file ``<layer>.geojson`` for a map tool; return the stored areas.

    Areas are streamed into their file one by one, in the order of their codes.
    """
    root = root.rstrip("/")
    layers.write.parquet(f"{root}/areas")
    areas = spark.read.schema(layers.schema).parquet(f"{root}/areas")
    for (layer,) in areas.select("layer").distinct().collect():
        features = map_features(areas.where(F.col("layer") == layer)).orderBy("code").toLocalIterator()
        more = chain([""], repeat(","))
        lines = (before + row.feature for before, row in zip(more, features))
        storage.write_lines(spark, f"{root}/{layer}.geojson", chain(['{"type":"FeatureCollection","features":['], lines, ["]}"]))
    return areas

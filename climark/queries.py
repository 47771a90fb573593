"""Named jobs over an observation folder.

Each function takes a ``SparkSession`` and the folder holding the stored
tables (``station_days``, ``daily_lines``, ``delivered_files``,
``station_sites``, ``dept_regions``, ``geo_layers``) and returns a DataFrame.  Jobs that must
publish tables write them under a fresh run folder in the shared warehouse
and return what they published.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from climark.config import STANDARD_DEPARTMENTS
from climark.operators import annual, approx, cleaning, climate, episodes, geo, indices, quality, sites, stations
from climark.plans import load, nightly, redelivery, storage
from climark.plans.annual_table import refresh_annual_table
from climark.plans.typed_store import TypedStore
from climark.session import new_run_dir
from climark.sources import boundaries, daily_lines
from climark.sources.deliveries import FileFolder, LineTable, folder_deliveries, logged_deliveries
from climark.sources.tables import read_table, station_days, table_path
from climark.streaming import jobs as sjobs
from climark.streaming import load as sload
from climark.schema import ANNUAL_KEYS, CLEAN, TYPED

# The network's reference site, re-sent with every delivery.
REFERENCE_STATION = "13999001"


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the stored typed table, computed on the fly."""
    return cleaning.clean_observations(station_days(spark, folder))


def _lowland(spark: SparkSession, folder: str, years: Iterable[int] | None) -> DataFrame:
    return climate.lowland(clean_rows(spark, folder), years)


def dedup_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows without repeated station-days, the first stored copy kept."""
    return cleaning.dedup_keep_first(station_days(spark, folder))


def clean_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows after repeating the rules until nothing changes."""
    return cleaning.clean_until_stable(station_days(spark, folder))


def duplicate_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days delivered more than once, with survivor and agreement."""
    return cleaning.duplicate_station_days(station_days(spark, folder))


def correction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows changed by each cleaning step, in rule order."""
    return cleaning.correction_counts(station_days(spark, folder))


def refresh_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored annual summary with one over the stored typed rows."""
    run = new_run_dir(spark, "refresh_annual_summary")
    return nightly.refresh_annual(spark, station_days(spark, folder), f"{run}/annual")


def clean_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the typed table; publish clean rows, annual summary, report and audit."""
    run = new_run_dir(spark, "clean_station_days")
    return nightly.CleanJob(spark, run).run(station_days(spark, folder), with_audit=False)


def annual_summary_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored annual summary with one over the clean rows."""
    run = new_run_dir(spark, "annual_summary_clean")
    return nightly.refresh_annual(spark, clean_rows(spark, folder), f"{run}/annual")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaning report as a table and a text file; return the table."""
    run = new_run_dir(spark, "quality_report")
    typed = station_days(spark, folder)
    job = nightly.CleanJob(spark, run)
    kept = job.first_observations(typed)
    return job.write_report(typed, kept, cleaning.correct_observations(kept))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean table and, beside it, the audit of every change."""
    run = new_run_dir(spark, "cleaning_audit")
    job = nightly.CleanJob(spark, run)
    job.run(station_days(spark, folder), with_audit=True)
    return job.audit.read()


def reorganize_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the typed table, rows unchanged, in the lookup-friendly layout."""
    run = new_run_dir(spark, "reorganize_station_days")
    return nightly.reorganize(spark, station_days(spark, folder), f"{run}/station_days")


def _lines_and_files(spark: SparkSession, folder: str):
    return read_table(spark, folder, "daily_lines"), read_table(spark, folder, "delivered_files")


def parse_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every received delivered file."""
    return daily_lines.parse_daily_lines(*_lines_and_files(spark, folder))


def rejected_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the data lines that give no row, with the reason."""
    run = new_run_dir(spark, "rejected_daily_lines")
    rejected = daily_lines.rejected_daily_lines(*_lines_and_files(spark, folder))
    return nightly.write_quarantine(spark, rejected, f"{run}/quarantine")


def departments_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered department and whether it still needs loading."""
    return load.departments_to_load(read_table(spark, folder, "delivered_files"), station_days(spark, folder))


def delivered_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """What a load does with each delivered file, and the rows it takes."""
    lines, files = _lines_and_files(spark, folder)
    job = load.LoadJob(_store(spark, folder, new_run_dir(spark, "delivered_file_status")))
    judged, _ = job.plan(LineTable(lines), logged_deliveries(files))
    return load.plan_table(spark, judged, 1).select("file_name", "departement", "status", "rows_loaded")


def _store(spark: SparkSession, folder: str, run: str) -> TypedStore:
    return TypedStore(spark, f"{run}/typed", [table_path(folder, "station_days")])


def load_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load new department files into the typed table; return the rows appended."""
    run = new_run_dir(spark, "load_daily_files")
    job = load.LoadJob(_store(spark, folder, run), annual_root=f"{run}/annual")
    return job.appended(load.load_logged(job, *_lines_and_files(spark, folder)))


def load_stored_files(
    spark: SparkSession, folder: str, delivered: str, departments: Iterable[str] | None = None
) -> DataFrame:
    """Load CSV and gzip files from the folder ``delivered``; return the rows appended.

    Only files of pending departments, and of ``departments`` if given, are opened.
    """
    run = new_run_dir(spark, "load_stored_files")
    job = load.LoadJob(_store(spark, folder, run), annual_root=f"{run}/annual")
    logged = logged_deliveries(read_table(spark, folder, "delivered_files"))
    return job.appended(job.run(FileFolder(spark, delivered), logged, departments))


def load_file_folder(
    spark: SparkSession, folder: str, delivered: str, departments: Iterable[str] | str | None = None
) -> DataFrame:
    """Load the department files found in the folder ``delivered``, without a delivery log; return the rows appended.

    ``departments`` are loaded in their order (default: all, ascending); ``standard`` names the usual choice.
    """
    run = new_run_dir(spark, "load_file_folder")
    job = load.LoadJob(_store(spark, folder, run), annual_root=f"{run}/annual")
    chosen = STANDARD_DEPARTMENTS if departments == "standard" else departments
    return job.appended(job.run(FileFolder(spark, delivered), folder_deliveries(spark, delivered, chosen)))


def concurrent_loads(spark: SparkSession, folder: str, loads: int = 2) -> DataFrame:
    """Run several loads into one typed table at the same time; return the rows they appended together."""
    run = new_run_dir(spark, "concurrent_loads")
    lines, files = _lines_and_files(spark, folder)
    jobs = [load.LoadJob(_store(spark, folder, run)) for _ in range(loads)]
    with ThreadPoolExecutor(loads) as pool:
        list(pool.map(lambda job: load.load_logged(job, lines, files), jobs))
    refresh_annual_table(jobs[0].store, f"{run}/annual")
    added = jobs[0].store.read_deliveries()
    return added if added is not None else spark.createDataFrame([], TYPED)


def append_to_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load new files and add their rows, flagged partial, to the table already cleaned."""
    run = new_run_dir(spark, "append_to_clean_table")
    clean = storage.VersionedTable(spark, f"{run}/clean")
    nightly.write_clustered(clean_rows(spark, folder), clean)
    load.load_logged(load.LoadJob(_store(spark, folder, run), clean=clean), *_lines_and_files(spark, folder))
    return clean.read(CLEAN)


def replace_redelivered_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored departments by their newly published history; return the typed table."""
    run = new_run_dir(spark, "replace_redelivered_departments")
    table, summary = (storage.VersionedTable(spark, f"{run}/{name}") for name in ("typed", "annual"))
    lines, files = _lines_and_files(spark, folder)
    return redelivery.replace_departments(lines, files, station_days(spark, folder), table, summary, f"{run}/staged")


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that a newly published history would change in stored departments."""
    typed = station_days(spark, folder)
    staged = f"{new_run_dir(spark, 'redelivery_changes')}/staged"
    return redelivery.redelivery_changes(*redelivery.redelivered_rows(*_lines_and_files(spark, folder), typed, staged), typed)


class LoadStopped(Exception):
    """A load was interrupted between two files."""


class StoppingStore(TypedStore):
    """A typed table that interrupts its load once ``files_left`` files are published."""

    files_left = 0

    def publish(self, place: str, key: str) -> bool:
        if not self.files_left:
            raise LoadStopped(key)
        self.files_left -= 1
        return super().publish(place, key)


def rerun_load_after_stop(spark: SparkSession, folder: str, stops: Iterable[int] = (1, 2)) -> DataFrame:
    """Interrupt the load several times, then complete it; return the typed table.

    Each attempt in ``stops`` is broken off by an error after that many files; the next
    one resumes the recorded plan.  A last run after the complete one adds nothing.
    """
    run = new_run_dir(spark, "rerun_load_after_stop")
    store = _store(spark, folder, run)
    lines, files = _lines_and_files(spark, folder)
    for n in stops:
        stopping = StoppingStore(spark, store.root, store.base_paths)
        stopping.files_left = n
        with suppress(LoadStopped):
            load.load_logged(load.LoadJob(stopping), lines, files)
    load.load_logged(load.LoadJob(store), lines, files)
    load.load_logged(load.LoadJob(store), lines, files)
    return store.read()


def stream_load_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered lines with a checkpointed stream; return the rows it published."""
    run = new_run_dir(spark, "stream_load_daily_files")
    query, job = sload.start_load(
        spark, table_path(folder, "daily_lines"), read_table(spark, folder, "delivered_files"),
        station_days(spark, folder), run,
    )
    sjobs.run_until_idle(query)
    return job.appended()


def load_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh: load new files, then clean the whole typed table."""
    run = new_run_dir(spark, "load_and_clean")
    store = _store(spark, folder, run)
    load.load_logged(load.LoadJob(store), *_lines_and_files(spark, folder))
    return nightly.CleanJob(spark, f"{run}/cleaned").run(store.read(), with_audit=False)


def publish_dashboard_datasets(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Clean, then publish one dataset per dashboard chart; return the index."""
    run = new_run_dir(spark, "publish_dashboard_datasets")
    clean = nightly.CleanJob(spark, f"{run}/cleaned").run(station_days(spark, folder), with_audit=False)
    return nightly.publish_dashboard(
        spark, clean, read_table(spark, folder, "dept_regions"), read_boundaries(spark, folder),
        f"{run}/dashboard", years,
    )


def yearly_mean_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland daily temperature per year."""
    return climate.yearly_mean_temperature(_lowland(spark, folder, years))


def station_mean_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland temperature per station id, name and position."""
    return climate.station_mean_temperature(_lowland(spark, folder, years))


def yearly_precipitation(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean station rain total per year."""
    return climate.yearly_precipitation(_lowland(spark, folder, years))


def yearly_max_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Highest daily maximum per year."""
    return climate.yearly_max_temperature(_lowland(spark, folder, years))


def summer_heat_by_station(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean June-August daily maximum per station."""
    return climate.summer_heat_by_station(_lowland(spark, folder, years))


def warmest_stations(spark: SparkSession, folder: str, years: Iterable[int] | None = None, n: int = 20) -> DataFrame:
    """Top station names by mean lowland temperature."""
    return climate.warmest_stations(_lowland(spark, folder, years), n)


def station_name_temperature_series(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None, names: Iterable[str] | None = None
) -> DataFrame:
    """Yearly mean temperature series per station name."""
    return climate.station_name_temperature_series(_lowland(spark, folder, years), names)


def frost_days_per_year(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean frost days per station and year."""
    return climate.frost_days_per_year(_lowland(spark, folder, years))


def yearly_mean_wind(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean daily wind per year."""
    return climate.yearly_mean_wind(_lowland(spark, folder, years))


def hot_days_per_year(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None, threshold: float = 35.0
) -> DataFrame:
    """Mean hot days per station and year."""
    return climate.hot_days_per_year(_lowland(spark, folder, years), threshold)


def monthly_temperature_heatmap(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean temperature by year and month."""
    return climate.monthly_temperature_heatmap(_lowland(spark, folder, years))


def hottest_years(spark: SparkSession, folder: str, years: Iterable[int] | None = None, n: int = 10) -> DataFrame:
    """Years with the highest daily maximum."""
    return climate.hottest_years(_lowland(spark, folder, years), n)


def precipitation_extremes(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None, drought_mm: float = 500.0
) -> DataFrame:
    """Yearly spread of station rain totals against a drought line."""
    return climate.precipitation_extremes(_lowland(spark, folder, years), drought_mm)


def wettest_stations(spark: SparkSession, folder: str, years: Iterable[int] | None = None, n: int = 10) -> DataFrame:
    """Top station names by mean yearly rain total."""
    return climate.wettest_stations(_lowland(spark, folder, years), n)


def monthly_precipitation(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean rain total per calendar month."""
    return climate.monthly_precipitation(_lowland(spark, folder, years))


def department_year_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland temperature per department and year."""
    return climate.department_year_temperature(_lowland(spark, folder, years))


def department_mean_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland temperature per department."""
    return geo.department_mean_temperature(_lowland(spark, folder, years))


def region_mean_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland temperature per region."""
    return geo.region_mean_temperature(_lowland(spark, folder, years), read_table(spark, folder, "dept_regions"))


def region_year_temperature(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Mean lowland temperature per region and year."""
    return geo.region_year_temperature(_lowland(spark, folder, years), read_table(spark, folder, "dept_regions"))


def read_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Both boundary layers, one row per area."""
    return boundaries.features(read_table(spark, folder, "geo_layers"))


def department_choropleth(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Department means with their boundaries."""
    return geo.department_choropleth(_lowland(spark, folder, years), read_boundaries(spark, folder))


def region_choropleth(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Region means with their boundaries."""
    return geo.region_choropleth(
        _lowland(spark, folder, years), read_table(spark, folder, "dept_regions"), read_boundaries(spark, folder)
    )


def publish_map_layers(
    spark: SparkSession, folder: str, boundary_files: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Publish both temperature maps as GeoJSON files, with the areas in the folder ``boundary_files``."""
    layers = geo.map_layers(
        _lowland(spark, folder, years), read_table(spark, folder, "dept_regions"), boundaries.scan_boundary_folder(spark, boundary_files)
    )
    return nightly.publish_map_layers(spark, layers, f"{new_run_dir(spark, 'publish_map_layers')}/maps")


def observations_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily rows with their region."""
    return geo.attach_region(clean_rows(spark, folder), read_table(spark, folder, "dept_regions"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, date span and station names of the stored typed table."""
    return quality.table_profile(station_days(spark, folder))


def missing_value_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Missing percentages of the six measures after cleaning."""
    return quality.missing_value_rates(clean_rows(spark, folder))


def quality_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per quality flag."""
    return quality.quality_flag_counts(clean_rows(spark, folder))


def missing_rates_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Missing percentages per department after cleaning."""
    return quality.missing_rates_by_department(clean_rows(spark, folder))


def quality_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Complete and partial rows per department and year."""
    return quality.quality_by_department_year(clean_rows(spark, folder))


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows lost in cleaning and the share kept."""
    typed = station_days(spark, folder)
    return quality.retention(typed, cleaning.clean_observations(typed))


def station_identity_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names, positions and altitudes each station was stored under."""
    return stations.station_identity_variants(clean_rows(spark, folder))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reported and complete days per station and year."""
    return stations.station_year_coverage(clean_rows(spark, folder))


def stations_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids, names and rows per department."""
    return stations.stations_per_department(clean_rows(spark, folder))


def station_warming_trend(spark: SparkSession, folder: str, min_years: int = 10) -> DataFrame:
    """Per-station slope of yearly mean temperature, per decade."""
    return stations.station_warming_trend(clean_rows(spark, folder), min_years)


def station_daily_history(
    spark: SparkSession, folder: str, station: str = REFERENCE_STATION, from_date=None, to_date=None
) -> DataFrame:
    """One station's clean daily rows over a date range (default: the reference site)."""
    return stations.station_daily_history(clean_rows(spark, folder), station, from_date, to_date)


def approx_yearly_temperature_quantiles(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Approximate yearly percentiles of lowland daily mean temperature."""
    return approx.approx_yearly_temperature_quantiles(_lowland(spark, folder, years))


def approx_station_name_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct clean station names."""
    return approx.approx_station_name_count(clean_rows(spark, folder))


def approx_stations_per_year(spark: SparkSession, folder: str, years: Iterable[int] | None = None) -> DataFrame:
    """Approximate number of reporting lowland stations per year."""
    return approx.approx_stations_per_year(_lowland(spark, folder, years))


def station_monthly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's monthly mean temperature against its own 1991-2020 normal."""
    return climate.station_monthly_anomaly(clean_rows(spark, folder))


def heatwave_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three consecutive days at 30 °C or more, per station."""
    return episodes.heatwave_episodes(clean_rows(spark, folder))


def observations_at_registered_site(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily rows with the official site of their station on that day."""
    return sites.observations_at_registered_site(clean_rows(spark, folder), read_table(spark, folder, "station_sites"))


def first_last_frost(spark: SparkSession, folder: str) -> DataFrame:
    """First autumn and last spring frost day per station and winter."""
    return indices.first_last_frost(clean_rows(spark, folder))


def station_climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Heat, cold, heavy rain and spell indices per station and year."""
    return indices.station_climate_indices(clean_rows(spark, folder))


def rainfall_return_levels(
    spark: SparkSession, folder: str, periods: Sequence[int] = indices.RETURN_PERIODS,
    min_days: int = 300, min_years: int = 10,
) -> DataFrame:
    """Daily rainfall to expect once in each of ``periods`` years, per station."""
    return indices.rainfall_return_levels(clean_rows(spark, folder), periods, min_days, min_years)


def monthly_records_broken(spark: SparkSession, folder: str, min_years: int = 10) -> DataFrame:
    """Days on which a station broke its heat or cold record for the month."""
    return indices.monthly_records_broken(clean_rows(spark, folder), min_years)


def suspect_temperatures(spark: SparkSession, folder: str, min_values: int = 30) -> DataFrame:
    """Temperatures far outside what their station usually reports in that month."""
    return indices.suspect_temperatures(clean_rows(spark, folder), min_values)


def _stream_summary(
    spark: SparkSession, folder: str, job: str, summarise, keys: list[str]
) -> DataFrame:
    run = new_run_dir(spark, job)
    query, log = sjobs.start_summary(spark, table_path(folder, "station_days"), run, summarise, keys)
    sjobs.run_until_idle(query)
    return log.current()


def stream_clean_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows appended by a checkpointed stream over the stored rows."""
    run = new_run_dir(spark, "stream_clean_station_days")
    sjobs.run_until_idle(sjobs.start_clean(spark, table_path(folder, "station_days"), run))
    return sjobs.read_clean(spark, run)


def stream_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Annual station summary of clean rows, kept current by a stream."""
    return _stream_summary(spark, folder, "stream_annual_summary", annual.annual_summary, ANNUAL_KEYS)


def stream_yearly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean lowland temperature, kept current by a stream."""
    return _stream_summary(
        spark, folder, "stream_yearly_mean_temperature",
        lambda clean: climate.yearly_mean_temperature(climate.lowland(clean)), ["annee"],
    )


def stream_department_year_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lowland temperature per department and year, kept current by a stream."""
    return _stream_summary(
        spark, folder, "stream_department_year_temperature",
        lambda clean: climate.department_year_temperature(climate.lowland(clean)), ["departement", "annee"],
    )


def stream_quality_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of clean rows per quality flag."""
    return _stream_summary(spark, folder, "stream_quality_flag_counts", quality.flag_counts, ["data_quality"])

"""Each query that SQL can state, compared with its reference SQL in DuckDB."""

import os

import pytest

from climark import queries as q
from climark.operators import annual, cleaning, climate, episodes, geo, indices, quality, sites, stations
from climark.plans import load
from tests.duck import duck, same_rows

CASES = {
    "dedup_station_days": (q.dedup_station_days, cleaning.DEDUP_STATION_DAYS_SQL),
    "clean_until_stable": (q.clean_until_stable, cleaning.CLEAN_UNTIL_STABLE_SQL),
    "duplicate_station_days": (q.duplicate_station_days, cleaning.DUPLICATE_STATION_DAYS_SQL),
    "correction_counts": (q.correction_counts, cleaning.CORRECTION_COUNTS_SQL),
    "refresh_annual_summary": (q.refresh_annual_summary, annual.REFRESH_ANNUAL_SUMMARY_SQL),
    "yearly_mean_temperature": (q.yearly_mean_temperature, climate.YEARLY_MEAN_TEMPERATURE_SQL),
    "station_mean_temperature": (q.station_mean_temperature, climate.STATION_MEAN_TEMPERATURE_SQL),
    "yearly_precipitation": (q.yearly_precipitation, climate.YEARLY_PRECIPITATION_SQL),
    "yearly_max_temperature": (q.yearly_max_temperature, climate.YEARLY_MAX_TEMPERATURE_SQL),
    "summer_heat_by_station": (q.summer_heat_by_station, climate.SUMMER_HEAT_BY_STATION_SQL),
    "warmest_stations": (q.warmest_stations, climate.WARMEST_STATIONS_SQL),
    "station_name_temperature_series": (
        q.station_name_temperature_series, climate.STATION_NAME_TEMPERATURE_SERIES_SQL),
    "frost_days_per_year": (q.frost_days_per_year, climate.FROST_DAYS_PER_YEAR_SQL),
    "yearly_mean_wind": (q.yearly_mean_wind, climate.YEARLY_MEAN_WIND_SQL),
    "hot_days_per_year": (q.hot_days_per_year, climate.HOT_DAYS_PER_YEAR_SQL),
    "monthly_temperature_heatmap": (q.monthly_temperature_heatmap, climate.MONTHLY_TEMPERATURE_HEATMAP_SQL),
    "hottest_years": (q.hottest_years, climate.HOTTEST_YEARS_SQL),
    "precipitation_extremes": (q.precipitation_extremes, climate.PRECIPITATION_EXTREMES_SQL),
    "wettest_stations": (q.wettest_stations, climate.WETTEST_STATIONS_SQL),
    "monthly_precipitation": (q.monthly_precipitation, climate.MONTHLY_PRECIPITATION_SQL),
    "department_year_temperature": (q.department_year_temperature, climate.DEPARTMENT_YEAR_TEMPERATURE_SQL),
    "department_mean_temperature": (q.department_mean_temperature, geo.DEPARTMENT_MEAN_TEMPERATURE_SQL),
    "region_mean_temperature": (q.region_mean_temperature, geo.REGION_MEAN_TEMPERATURE_SQL),
    "region_year_temperature": (q.region_year_temperature, geo.REGION_YEAR_TEMPERATURE_SQL),
    "observations_with_region": (q.observations_with_region, geo.OBSERVATIONS_WITH_REGION_SQL),
    "table_profile": (q.table_profile, quality.TABLE_PROFILE_SQL),
    "missing_value_rates": (q.missing_value_rates, quality.MISSING_VALUE_RATES_SQL),
    "quality_flag_counts": (q.quality_flag_counts, quality.QUALITY_FLAG_COUNTS_SQL),
    "missing_rates_by_department": (q.missing_rates_by_department, quality.MISSING_RATES_BY_DEPARTMENT_SQL),
    "quality_by_department_year": (q.quality_by_department_year, quality.QUALITY_BY_DEPARTMENT_YEAR_SQL),
    "retention_summary": (q.retention_summary, quality.RETENTION_SUMMARY_SQL),
    "station_identity_variants": (q.station_identity_variants, stations.STATION_IDENTITY_VARIANTS_SQL),
    "station_year_coverage": (q.station_year_coverage, stations.STATION_YEAR_COVERAGE_SQL),
    "stations_per_department": (q.stations_per_department, stations.STATIONS_PER_DEPARTMENT_SQL),
    "station_warming_trend": (q.station_warming_trend, stations.STATION_WARMING_TREND_SQL),
    "station_daily_history": (q.station_daily_history, stations.STATION_DAILY_HISTORY_SQL),
    "clean_station_days": (q.clean_station_days, cleaning.CLEAN_STATION_DAYS_SQL),
    "annual_summary_clean": (q.annual_summary_clean, annual.ANNUAL_SUMMARY_CLEAN_SQL),
    "quality_report": (q.quality_report, quality.QUALITY_REPORT_SQL),
    "cleaning_audit": (q.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "reorganize_station_days": (q.reorganize_station_days, cleaning.REORGANIZE_STATION_DAYS_SQL),
    "departments_to_load": (q.departments_to_load, load.DEPARTMENTS_TO_LOAD_SQL),
    "heatwave_episodes": (q.heatwave_episodes, episodes.HEATWAVE_EPISODES_SQL),
    "station_monthly_anomaly": (q.station_monthly_anomaly, climate.STATION_MONTHLY_ANOMALY_SQL),
    "observations_at_registered_site": (q.observations_at_registered_site, sites.OBSERVATIONS_AT_REGISTERED_SITE_SQL),
    "first_last_frost": (q.first_last_frost, indices.FIRST_LAST_FROST_SQL),
    "station_climate_indices": (q.station_climate_indices, indices.STATION_CLIMATE_INDICES_SQL),
    "rainfall_return_levels": (q.rainfall_return_levels, indices.RAINFALL_RETURN_LEVELS_SQL),
    "monthly_records_broken": (q.monthly_records_broken, indices.MONTHLY_RECORDS_BROKEN_SQL),
    "suspect_temperatures": (q.suspect_temperatures, indices.SUSPECT_TEMPERATURES_SQL),
}


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name):
    fn, sql = CASES[name]
    for folder in _folders(data_dir):
        df = fn(spark, folder)
        cols, expected = duck(folder, sql)
        assert df.columns == cols
        ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
        assert ok, f"{folder}: {msg}"

"""Every chart of the dashboard equals its own query, and the daily rows are read once."""

import pytest

from climark import queries as q
from climark.operators.climate import lowland
from climark.operators.dashboard import dashboard_charts, dashboard_cube
from climark.sources.tables import read_table
from tests.duck import same_rows

CHARTS = {
    "temperature_trend": q.yearly_mean_temperature, "station_temperatures": q.station_mean_temperature,
    "annual_precipitation": q.yearly_precipitation, "max_temperature_records": q.yearly_max_temperature,
    "summer_heat": q.summer_heat_by_station, "warmest_cities": q.warmest_stations,
    "city_temperature_series": q.station_name_temperature_series, "department_choropleth": q.department_choropleth,
    "region_choropleth": q.region_choropleth, "frost_days": q.frost_days_per_year, "wind_trend": q.yearly_mean_wind,
    "hot_days": q.hot_days_per_year, "monthly_heatmap": q.monthly_temperature_heatmap, "hottest_years": q.hottest_years,
    "precipitation_extremes": q.precipitation_extremes, "wettest_cities": q.wettest_stations, "monthly_precipitation": q.monthly_precipitation,
}


@pytest.mark.parametrize("part, years", [("sf0.001", None), ("odd", None), ("odd", [1987, 2003, 2004])])
def test_charts_of_the_cube_equal_their_own_queries(spark, data_dir, scratch, part, years):
    folder = f"{data_dir}/{part}"
    dashboard_cube(lowland(q.clean_rows(spark, folder), years)).write.parquet(f"{scratch}/cube")
    charts = dashboard_charts(spark.read.parquet(f"{scratch}/cube"), read_table(spark, folder, "dept_regions"), q.read_boundaries(spark, folder))
    assert charts.keys() == CHARTS.keys()
    for name, query in CHARTS.items():
        own = query(spark, folder, years)
        assert charts[name].columns == own.columns
        same, difference = same_rows(charts[name].collect(), own.collect())
        assert same, (name, difference)

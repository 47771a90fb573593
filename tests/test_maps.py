"""Temperature maps against the boundary files read with Python's json module."""

import json
from pathlib import Path

from climark import queries as q
from climark.sources.tables import read_table


def test_maps_keep_every_area_and_its_shape(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    areas = {}
    for row in read_table(spark, folder, "geo_layers").collect():
        (tmp_path / f"{row.layer}.geojson").write_text(row.geojson, encoding="utf-8")
        areas |= {(row.layer, f["properties"]["code"]): f for f in json.loads(row.geojson)["features"]}
    warmth = {("departements", r.code): r.temp_moy for r in q.department_mean_temperature(spark, folder).collect()}
    warmth |= {("regions", r.code): r.temp_moy for r in q.region_mean_temperature(spark, folder).collect()}
    maps = q.publish_map_layers(spark, folder, str(tmp_path))
    rows = {(r.layer, r.code): r for r in maps.collect()}
    assert rows.keys() == areas.keys()
    for key, area in areas.items():
        assert json.loads(rows[key].geometry) == area["geometry"] and rows[key].nom == area["properties"]["nom"]
        assert rows[key].temp_moy == warmth.get(key)
    assert any(r.temp_moy is None for r in rows.values())

    published = Path(maps.inputFiles()[0].removeprefix("file:").replace("///", "/")).parents[1]
    for layer in ("departements", "regions"):
        collection = json.loads((published / f"{layer}.geojson").read_text(encoding="utf-8"))
        features = {f["properties"]["code"]: f for f in collection["features"]}
        assert collection["type"] == "FeatureCollection" and features.keys() == {c for of, c in areas if of == layer}
        for code, f in features.items():
            row = rows[layer, code]
            assert f["properties"] == {"code": code, "nom": row.nom, "temp_moy": row.temp_moy} and f["geometry"] == json.loads(row.geometry)

    departments = {r.code: r for r in q.department_choropleth(spark, folder).collect()}
    regions = {r.code: r for r in q.region_choropleth(spark, folder).collect()}
    for layer, charts in (("departements", departments), ("regions", regions)):
        assert {c: r.temp_moy for c, r in charts.items()} == {c: t for (of, c), t in warmth.items() if of == layer}
        assert {c for c, r in charts.items() if r.geometry is None} == {c for c in charts if (layer, c) not in areas}

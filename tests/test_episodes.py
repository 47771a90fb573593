"""Heatwave episodes against a brute-force walk over made-up days."""

import datetime as dt

from climark.operators.episodes import heatwave_episodes
from climark.schema import CLEAN


def _row(station, day, tmax, row_id):
    return dict(
        id=row_id, num_poste=station, nom_station="SITE", lat=45.0, lon=5.0, altitude=100.0,
        date=day, annee=day.year if day else None, mois=day.month if day else None,
        temp_moyenne=None, temp_max=tmax, temp_min=None, precipitation=0.0, duree_gel=None,
        vent_moyen=None, departement="01", data_quality="partial",
    )


def _brute(rows, threshold=30.0, min_days=3):
    hot = {}
    for r in rows:
        if r["num_poste"] and r["date"] and r["temp_max"] is not None and r["temp_max"] >= threshold:
            hot.setdefault(r["num_poste"], {})
            d = hot[r["num_poste"]]
            d[r["date"]] = max(d.get(r["date"], r["temp_max"]), r["temp_max"])
    out = []
    for station, days in hot.items():
        run = []
        for day in sorted(days) + [None]:
            if run and (day is None or day != run[-1] + dt.timedelta(days=1)):
                if len(run) >= min_days:
                    out.append((station, run[0], run[-1], len(run), max(days[x] for x in run)))
                run = []
            if day is not None:
                run.append(day)
    return sorted(out)


def test_episodes_match_brute_force(spark):
    # Made-up readings: a run across a year end, a run broken by a missing
    # maximum, a two-day run (too short), a day exactly at the threshold,
    # a station without id and a whole hot year followed by more hot days.
    d = dt.date
    days = []
    a = [(d(2019, 12, 30), 31.0), (d(2019, 12, 31), 30.0), (d(2020, 1, 1), 32.5), (d(2020, 1, 2), 29.9),
         (d(2020, 7, 1), 33.0), (d(2020, 7, 2), None), (d(2020, 7, 3), 34.0), (d(2020, 7, 4), 35.0),
         (d(2020, 7, 5), 36.0), (d(2020, 8, 1), 31.0), (d(2020, 8, 2), 31.0)]
    days += [("01000001", day, t) for day, t in a]
    days += [(None, d(2020, 7, k), 40.0) for k in range(1, 6)]
    start = d(2021, 12, 25)
    days += [("01000002", start + dt.timedelta(days=k), 30.0 + (k % 5)) for k in range(380)]
    rows = [_row(s, day, t, i) for i, (s, day, t) in enumerate(days)]
    got = heatwave_episodes(spark.createDataFrame(rows, CLEAN)).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows)
    assert len(got) == 3

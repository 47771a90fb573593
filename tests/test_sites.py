"""Sites of stations by day, against a walk over every registered period."""

import datetime as dt

from climark.operators.sites import observations_at_registered_site
from climark.schema import CLEAN, STATION_SITES

D = dt.date

# Made-up registry: sites side by side, a gap, a site inside another, a period registered twice,
# one that ends before it begins, one of a single day and one without a station.
SITES = [
    (1, "A", D(2000, 1, 1), D(2000, 1, 10), "OLD", 45.0, 5.0, 100.0),
    (2, "A", D(2000, 1, 8), D(2000, 1, 20), None, 45.1, 5.1, None),
    (3, "A", D(2000, 1, 12), D(2000, 1, 14), "INNER", 45.2, 5.2, 120.0),
    (4, "A", D(2000, 1, 25), None, "NEW", 45.3, 5.3, 130.0),
    (5, "A", D(2000, 1, 25), None, "NEW AGAIN", 45.3, 5.3, 130.0),
    (5, "A", D(2000, 1, 25), None, "NEW AGAIN", 45.3, 5.3, 130.0),
    (6, "A", D(2000, 1, 23), D(2000, 1, 22), "NEVER", 0.0, 0.0, 0.0),
    (7, "B", D(2000, 1, 5), D(2000, 1, 5), "ONE DAY", 46.0, 6.0, 10.0),
    (8, None, D(2000, 1, 1), None, "NOWHERE", 0.0, 0.0, 0.0),
]


def test_each_row_gets_the_site_of_its_day(spark):
    rows = [
        (i, station, "SITE", 1.0, 2.0, 3.0, D(2000, 1, 1) + dt.timedelta(days=day), 2000, 1, None, None, None, 1.0, None, None, "01", "partial")
        for i, (station, day) in enumerate((s, d) for s in ("A", "B", "C", None) for d in range(-2, 31))
    ]
    expected = {}
    for row in rows:
        holding = [s for s in SITES if s[1] is not None and s[1] == row[1] and s[2] <= row[6] <= (s[3] or D.max)]
        best = max(holding, key=lambda s: (s[2], s[0]), default=(None,) * 8)
        expected[row[0]] = (best[0], *best[4:])
    found = observations_at_registered_site(spark.createDataFrame(rows, CLEAN), spark.createDataFrame(SITES, STATION_SITES)).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.site_id, r.site_name, r.site_lat, r.site_lon, r.site_altitude) for r in found} == expected

"""The stored annual summary, kept current by adding the partial sums of new rows.

A refresh reads only rows that no earlier one has summed.  Their partial sums are stored, and a
numbered record names the deliveries they cover; only one of several refreshes can write it.  The
summary itself is a small aggregate of all partial sums and is replaced whole.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from climark.operators.annual import annual_parts, merge_annual_parts, summarise_annual_parts
from climark.plans import storage
from climark.plans.typed_store import TypedStore
from climark.schema import ANNUAL

STORED = "stored rows"


def refresh_annual_table(store: TypedStore, root: str) -> DataFrame:
    """Bring the annual summary under ``root`` up to date with the typed table and return it."""
    spark, log = store.spark, f"{root.rstrip('/')}/sums"
    while True:
        records = [json.loads(storage.read_text(spark, f"{log}/{n}")) for n in storage.list_files(spark, log)]
        summed = {name for r in records for name in r["covers"]}
        new = ({STORED} | store.published()) - summed
        if not new:
            break
        path = f"{root.rstrip('/')}/parts/{uuid.uuid4().hex}"
        rows = store.read_deliveries(new - {STORED})
        if STORED in new:
            rows = store.read_stored() if rows is None else store.read_stored().unionByName(rows)
        if rows is not None:
            annual_parts(rows).write.parquet(path)
        record = {"covers": sorted(new), "path": path if rows is not None else None}
        if storage.create_once(spark, f"{log}/{len(records) + 1:08d}.json", json.dumps(record)):
            records.append(record)
            break
    parts = spark.read.parquet(*[r["path"] for r in records if r["path"]])
    table = storage.VersionedTable(spark, root)
    table.write(summarise_annual_parts(merge_annual_parts(parts)))
    return table.read(ANNUAL)

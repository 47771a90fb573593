"""Delivered department files, parsed once into placed rows.

A delivery comes as a table of text lines or as a file in storage.  Either way each data line is
parsed once by Spark's CSV parser, with its fields bound through the file's own header, and
written with its place in the file.  What a load must know about a file (lines, rows, faults)
is counted on the written rows.  The driver handles names, headers and counts only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from climark.config import DATE_HEADER, HEADER_COLUMNS, MISSING_TOKENS
from climark.functions.text import null_if_missing
from climark.plans import storage
from climark.schema import TYPED_COLUMNS
from climark.sources.daily_lines import split_line, too_long, type_fields

# Lines that are placed together, and files read at the same time.
BLOCK_LINES = 1 << 15
FILES_AT_ONCE = 8
PLACED_COLUMNS = ["file_name", "block", "place", *[c for c in TYPED_COLUMNS if c != "id"]]


@dataclass(frozen=True)
class Delivery:
    """A delivered file, as its log or its name tells."""

    file_name: str
    departement: str
    received: bool = True
    declared_lines: int | None = None


@dataclass
class FileFacts:
    """What reading a file has shown: why it could not be read, or what it holds.

    ``blocks`` are (block, first place, rows) in file order.
    """

    lines: int = 0
    unread: str | None = None
    has_date: bool = False
    too_long: bool = False
    blocks: list[tuple[int, int, int]] = field(default_factory=list)
    staged: str | None = None

    @property
    def rows(self) -> int:
        return sum(n for _, _, n in self.blocks)

    def fault(self, declared_lines: int | None) -> str | None:
        """Why the file cannot be loaded, if so."""
        if self.unread:
            return self.unread
        if self.lines < (declared_lines or 0):
            return "cut_short"
        if not self.has_date:
            return "no_date_column"
        return "value_too_long" if self.too_long else None


def logged_deliveries(files: DataFrame) -> list[Delivery]:
    """The delivery log in loading order: by arrival, then name.  A file logged twice counts once."""
    rows = files.select("file_name", "departement", F.unix_micros("received_at").alias("at"), "declared_lines").collect()
    first = {r.file_name: r for r in reversed(rows)}
    ordered = sorted(first.values(), key=lambda r: (r.at is None, r.at or 0, r.file_name))
    return [Delivery(r.file_name, r.departement, r.at is not None, r.declared_lines) for r in ordered]


def folder_deliveries(spark: SparkSession, folder: str, departments: Iterable[str] | None = None) -> list[Delivery]:
    """The department files ``Q_<department>_...`` in a folder, in the order of ``departments`` (default: ascending), then by name."""
    named = [(m[1], name) for name in storage.list_files(spark, folder) if (m := re.match(r"Q_([^_]*)_", name))]
    order = {d: i for i, d in enumerate(sorted({d for d, _ in named}) if departments is None else dict.fromkeys(departments))}
    return [Delivery(name, d) for d, name in sorted((x for x in named if x[0] in order), key=lambda x: (order[x[0]], x[1]))]


def _typed(lines: DataFrame, headers: dict[str, str], departments: dict[str, str]) -> DataFrame:
    """Typed rows of data lines (file_name, line, ...), each bound through its file's header.

    Files with the same header share an expression, so no line is joined with its header.
    """
    alike, regions = defaultdict(list), defaultdict(list)
    for name, header in headers.items():
        alike[tuple(header.split(";"))].append(name)
        regions[departments[name]].append(name)

    def of_file(values: Iterable[tuple[Column, list[str]]]) -> Column:
        """The value whose files hold the line."""
        (chosen, _), *others = values
        for value, names in others:
            chosen = F.when(F.col("file_name").isin(names), value).otherwise(chosen)
        return chosen

    # Where each wanted column stands in a header; one that is absent lies before the first field.
    places = of_file([(F.lit([header.index(c) if c in header else -1 for c in HEADER_COLUMNS]), names) for header, names in alike.items()])
    own = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    parsed = lines.select(
        "file_name", *own, "line", places.alias("places"), of_file([(F.lit(d), names) for d, names in regions.items()]).alias("departement"),
        split_line(max(map(len, alike))).alias("fields"),
    )
    raw = parsed.withColumn("raw", F.transform("places", lambda place: null_if_missing(F.get("fields", place), MISSING_TOKENS)))
    dated = F.get("places", F.lit(list(HEADER_COLUMNS).index(DATE_HEADER))) >= 0
    return type_fields(raw.select(
        "file_name", *own, F.lit(0).alias("line_no"), "line", "departement", dated.alias("has_date_column"),
        *[F.get("raw", F.lit(i)).alias(f"_raw_{c}") for i, c in enumerate(HEADER_COLUMNS)],
    ), own)


def _count_rows(staged: DataFrame, facts: dict[str, FileFacts]) -> None:
    """Fill in rows, blocks and over-long values from the written rows, one small row per block."""
    valid = F.col("date").isNotNull()
    counted = staged.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.count_if(valid).alias("rows"), F.min(F.when(valid, F.col("place"))).alias("first"),
        F.max(valid & F.coalesce(too_long(), F.lit(False))).alias("too_long"),
    )
    for r in sorted(counted.collect(), key=lambda r: (r.file_name, r.block)):
        own = facts[r.file_name]
        own.lines += r.lines
        own.too_long |= bool(r.too_long)
        if r.rows:
            own.blocks.append((r.block, r.first, r.rows))


class LineTable:
    """Deliveries as a table of text lines (file_name, line_no, line); equal line numbers are copies."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def stage(self, deliveries: list[Delivery], target: str) -> dict[str, FileFacts]:
        """Write the placed rows of the deliveries to ``target`` and tell what they hold."""
        names = [d.file_name for d in deliveries]
        if not names:
            return {}
        lines = self.lines.where(F.col("file_name").isin(names))
        headers = {r.file_name: r.line or "" for r in lines.where("line_no = 1").select("file_name", "line").distinct().collect()}
        facts = {n: FileFacts(lines=int(n in headers), has_date=DATE_HEADER in headers.get(n, "").split(";"), staged=target) for n in names}
        data = lines.where("line_no > 1").withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES)).withColumn("at", F.col("line_no"))
        # Copies and places are found in line order within a block; one shuffle serves both.
        order = Window.partitionBy("file_name", "block").orderBy("at")
        spread = data.repartition("file_name", "block")
        single = _typed(spread, {n: headers.get(n, "") for n in names}, {d.file_name: d.departement for d in deliveries})
        single = single.withColumn("before", F.lag("at").over(order)).where("before IS NULL OR before <> at")
        placed = single.withColumn("place", F.count("date").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        placed.select(*PLACED_COLUMNS).write.parquet(target)
        _count_rows(placed.sparkSession.read.parquet(target), facts)
        return facts


class FileFolder:
    """Deliveries as plain or compressed CSV files in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _header(self, name: str) -> str | None:
        """The first line of a file, or None if it cannot be read."""
        try:
            first = self.spark.read.text(self._path(name)).limit(1).collect()
        except (PySparkException, Py4JJavaError) as error:
            if not _unreadable(error):
                raise
            return None
        return first[0].value if first else ""

    def _path(self, name: str) -> str:
        """The file's path, with characters escaped that paths read as patterns."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", f"{self.folder}/{name}")

    def _stage_file(self, delivery: Delivery, target: str) -> FileFacts:
        """Read a file to its end in a Spark job of its own.

        Archives are checked by their reader, length and checksum included; if it fails,
        nothing of the file counts.  One task has to read an archive, but its lines are dealt
        out in blocks before they are parsed.
        """
        header = self._header(delivery.file_name)
        if header is None or DATE_HEADER not in header.split(";"):
            return FileFacts(unread="cut_short" if header is None else "no_date_column")
        counted = Observation()
        # Tasks follow the order of the file, so the first line of the first one is the header.
        lines = self.spark.read.text(self._path(delivery.file_name)).select(
            F.lit(delivery.file_name).alias("file_name"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
        ).observe(counted, F.count(F.lit(1)).alias("lines")).where("at > 0")
        spread = lines.withColumn("block", F.floor(F.col("at") / BLOCK_LINES)).repartition("block")
        typed = _typed(spread, {delivery.file_name: header}, {delivery.file_name: delivery.departement})
        # Rows without a date are left out after they are placed: a filter before would parse each line twice.
        order = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        placed = typed.withColumn("place", F.count("date").over(order)).where("date IS NOT NULL")
        try:
            placed.select(*PLACED_COLUMNS).write.parquet(target)
        except (PySparkException, Py4JJavaError) as error:
            if not _unreadable(error):
                raise
            return FileFacts(unread="cut_short")
        facts = FileFacts(has_date=True, staged=target)
        _count_rows(self.spark.read.parquet(target), {delivery.file_name: facts})
        facts.lines = counted.get["lines"]
        return facts

    def stage(self, deliveries: list[Delivery], target: str) -> dict[str, FileFacts]:
        """Write the placed rows of each delivery below ``target`` and tell what they hold.

        A file that is absent or breaks off is told so and leaves the others alone.
        """
        there = set(storage.list_files(self.spark, self.folder))
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            read = {d.file_name: pool.submit(self._stage_file, d, f"{target}/{i}") for i, d in enumerate(deliveries) if d.file_name in there}
            return {d.file_name: read[d.file_name].result() if d.file_name in read else FileFacts(unread="missing") for d in deliveries}


def _unreadable(error: Exception) -> bool:
    """Whether a job failed because a file's content is damaged, not for a passing fault."""
    return bool(re.search("EOFException|ZipException|DataFormatException|Unexpected end of|gzip|incorrect (data|header) check|invalid (stored|block|distance|literal|code)", str(error)))

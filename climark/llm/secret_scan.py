"""Finds secrets in texts, and links the parts of credentials that are spread over a passage.

Passwords in assignments, access keys and long hexadecimal strings are secrets by their form.
A short password, a user name, a random-looking string or an address alone is none.  Such weak
parts are reported only where they complete each other: an interval join brings together the
parts that lie within one scope.  Everything runs in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weak parts whose beginnings are at most so many code points apart can belong together.
SCOPE = 300
ASSIGNED = r"[\"']?\x20*[:=]\x20*[\"']?"
# Secrets by form, in the order in which they are listed: pattern, what is not counted, and least length of the rest.
SECRETS = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){ASSIGNED}[A-Za-z0-9+/_.=-]+", rf"^[A-Za-z_]+{ASSIGNED}", 12),
    "access": ("AKIA[A-Z0-9]+", None, 18),
    "hex": ("[0-9a-f]{16,}+", None, 16),
}
# Weak parts; an address comes first, so that nothing within it counts as another part.
ENDPOINT = r"(?<![A-Za-z0-9])[a-z][a-z0-9+-]{1,15}+://[^\s\"'<>]++|(?<![A-Za-z])(?i:host|endpoint|server)" + ASSIGNED + r"[A-Za-z0-9.-]++(?::\d++)?"
IDENTIFIER = rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id){ASSIGNED}[A-Za-z0-9_.@+-]{{3,}}+|AKIA[A-Z0-9]{{8,}}+"
KEY = (
    rf"(?i:password|passwd|pwd|secret|token|api_?key|private_?key|access_?key){ASSIGNED}[A-Za-z0-9+/_.=-]{{6,}}+"
    r"|(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"
)
WEAK = {"endpoint": ENDPOINT, "identifier": IDENTIFIER, "key": KEY}
KINDS = [*SECRETS, "identifier", "key", "endpoint"]


def _matches(pattern: str, kind, fits) -> Column:
    """All matches of a pattern in ``text``: code points before each since the last one, its length and kind.

    ``kind`` and ``fits`` tell a match's kind and whether it counts.
    """
    def measured(found: Column) -> Column:
        gaps = F.split(F.col("text"), pattern, -1)
        return F.when(F.size(found) > 0, F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(match).alias("length"), kind(match).alias("kind"), fits(match).alias("fits"))))

    return F.flatten(F.transform(F.array(F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))), measured))


def _is_secret(match: Column, name: str) -> Column:
    _, lead, least = SECRETS[name]
    return F.char_length(F.regexp_replace(match, lead, "") if lead else match) >= least


def _weak_kind(match: Column) -> Column:
    return F.when(match.rlike(f"^(?:{ENDPOINT})$"), "endpoint").when(match.rlike(f"^(?:{IDENTIFIER})$"), "identifier").otherwise("key")


def _weak_alone(match: Column) -> Column:
    """Whether a part is no secret by its own form."""
    assigned = match.rlike(f"^(?:{SECRETS['assign'][0]})$") & _is_secret(match, "assign")
    return ~(assigned | (match.startswith("AKIA") & _is_secret(match, "access")) | match.rlike("^[0-9a-f]+$"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of ``parts`` (row, kind, start, ...) whose complementary parts lie within ``scope``.

    A key needs an identifier, an identifier a key, and an endpoint both.  Parts are compared
    with the first and last one of each kind in a stretch of the text, not with every other.
    """
    stretch = F.floor(F.col("start") / scope)
    ends = parts.groupBy("row", F.col("kind").alias("other"), stretch.alias("stretch")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = parts.select("row", "kind", "start", F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch")).join(ends, ["row", "stretch"])
    near = near.where((F.col("other") != F.col("kind")) & (F.col("other") != "endpoint"))
    near = near.where((F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope))
    needed = F.when(F.col("kind") == "endpoint", 2).otherwise(1)
    found = near.groupBy("row", "kind", "start").agg(F.count_distinct("other").alias("others")).where(F.col("others") >= needed)
    return parts.join(found.drop("others"), ["row", "kind", "start"], "left_semi")


def find_secrets(docs: DataFrame, folder: str, scope: int = SCOPE) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text), as doc_id and spans.

    ``spans`` lists (start, kind, end) in code points, the end exclusive, by start and then in the
    order of KINDS.  Null and empty texts have no span, and repeated rows are searched each on its
    own.  Where spans stand, not the texts, is written to ``folder``, which all executors share.
    """
    spark = docs.sparkSession
    everything = [_matches(p, lambda m, name=name: F.lit(name), lambda m, name=name: _is_secret(m, name)) for name, (p, _, _) in SECRETS.items()]
    everything.append(_matches("|".join(WEAK.values()), _weak_kind, lambda m: F.lit(True) & _weak_alone(m)))
    docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.array(*everything).alias("found")).write.parquet(f"{folder}/found")
    rows = spark.read.parquet(f"{folder}/found")

    matches = rows.select("row", F.posexplode("found").alias("search", "matches")).select("row", "search", F.posexplode("matches").alias("place", "match"))
    before = Window.partitionBy("row", "search").orderBy("place")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(before)
    spans = matches.select("row", "search", "match.kind", (end - F.col("match.length")).alias("start"), end.alias("end"), "match.fits")
    own = F.col("search") < len(SECRETS)
    linked = linked_parts(spans.where(~own), scope)
    reported = spans.where(own & F.col("fits")).unionByName(linked.where("fits").select(*spans.columns))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.select("row", "doc_id").join(listed, "row", "left").select("doc_id", spans.alias("spans"))

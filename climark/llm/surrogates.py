"""Replacement of personal data and secrets by surrogates of the same kind.

The same entity gets the same surrogate in every document, different entities get
different ones, and who does not know the key cannot tell which belongs to which.
Everything runs in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climark.session import new_run_dir

FREE = r"(?<![\p{L}\p{N}._%+-])"  # not inside a word, so long words are tried once
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа"
# Numbers without a country code, in the groups that French, British and North American ones are written in.
NATIONAL = (
    r"(?<!\d[ .-])(?:0[1-9](?:[ .-]\d{2}){4}(?![ .-]\d{2}(?!\d))|\(?0[1-9]\d\)?[ -]\d{4}[ -]\d{4}|\(?0[1-9]\d{2}\)?[ -]\d{3}[ -]\d{4}"
    r"|\(?0[1-9]\d{3}\)?[ -]\d{3}[ -]?\d{3}|\(?[2-9]\d{2}\)? [2-9]\d{2} \d{4})"
)
HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": FREE + r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<!\p{L})(?i:password|passwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}+|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "phone": rf"(?<![\p{{L}}\p{{N}}+])(?:{NATIONAL}|" + r"\+\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4})(?!\d)",
    "ip": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:]|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "number": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "name": rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?",
}
# All begin at the start of a word, so most positions are ruled out by one look back.
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"
# What stays of an entity: keywords before secrets, country codes or the zero before area codes, a card's first digit, titles.
KEPT = {
    "secret": r"^(?:AKIA|[^=:]+[=:]\s*[\"']?)",
    "phone": r"^(?:\+\d{1,3}(?=[ .(-])|\(?0)",
    "card": r"^\d",
    "iban": r"^[A-Z]{2}",
    "name": r"^\S+ ",
}
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"
ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
FIRST_NAMES = {
    (False, False): ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin"],
    (False, True): ["Alma", "Clara", "Elena", "Emma", "Julia", "Laura", "Nora", "Sofia"],
    (True, False): ["Антон", "Борис", "Иван", "Олег"],
    (True, True): ["Анна", "Вера", "Мария", "Ольга"],
}
ROUNDS_APART = "\x1f"


def kind_of(entity: Column) -> Column:
    """The kind of an entity found by ANY: the first whose pattern it matches whole."""
    kind = None
    for name, pattern in PATTERNS.items():
        # Look-arounds hold at the ends of a string cut out of its text.
        matches = entity.rlike(f"^(?:{pattern})$")
        kind = F.when(matches, name) if kind is None else kind.when(matches, name)
    return kind.otherwise("number")


def _kept(entity: Column, kind: Column) -> Column:
    kept = F.lit("")
    for name, pattern in KEPT.items():
        kept = F.when(kind == name, F.regexp_extract(entity, pattern, 0)).otherwise(kept)
    return kept


def identity_of(entity: Column, kind: Column) -> Column:
    """What makes two mentions the same entity: letters without case, and digits, but no format."""
    same = F.regexp_replace(F.lower(entity), r"[^\p{L}\p{N}]+", "")
    same = F.when(kind.isin("email", "ip", "ipv6"), F.lower(entity)).otherwise(same)
    secret = F.regexp_replace(entity, KEPT["secret"], "")
    return F.concat_ws(":", kind, F.when(kind == "secret", secret).otherwise(same))


def _pick(choices: Column, random: Column) -> Column:
    return F.get(choices, F.pmod(random, F.size(choices)).cast("int"))


def surrogate_of(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity; another ``attempt`` gives another one."""
    seed = F.concat_ws(ROUNDS_APART, F.lit(key), identity_of(entity, kind), attempt.cast("string"))
    digest = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit(ROUNDS_APART)), 512))
    number = lambda i: F.conv(F.substring(digest, F.pmod(i * 4, F.lit(252)) + 1, F.lit(4)), 16, 10).cast("int")
    kept = _kept(entity, kind)
    body = F.substring(entity, F.char_length(kept) + 1, F.char_length(entity))
    hexadecimal = body.rlike("^[0-9a-f]+$")

    def letter(c: Column, random: Column) -> Column:
        low = F.lower(c)
        letters = F.when(low.rlike("[а-я]"), CYRILLIC).when(low.rlike("[a-z]"), F.when(hexadecimal, "abcdef").otherwise(LATIN)).otherwise(ACCENTED)
        new = F.substring(letters, F.pmod(random, F.char_length(letters)) + 1, F.lit(1))
        return F.when(low == c, new).otherwise(F.upper(new))

    def step(state: Column, c: Column) -> Column:
        random = number(state["used"])
        new = F.when(c.rlike(r"\p{N}"), F.pmod(random, F.lit(10)).cast("string")).when(c.rlike(r"\p{L}"), letter(c, random))
        return F.struct(F.concat(state["text"], F.coalesce(new, c)).alias("text"), (state["used"] + new.isNotNull().cast("int")).alias("used"))

    ending = F.when(kind == "email", F.regexp_extract(body, r"\.[^.]+$", 0)).otherwise("")
    shaped = F.substring(body, F.lit(1), F.char_length(body) - F.char_length(ending))
    shaped = F.aggregate(F.split(shaped, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), step)["text"]

    octets = F.concat_ws(".", *(F.pmod(number(F.lit(i)), F.lit(n)) + F.lit(1) for i, n in enumerate((222, 255, 255, 254))))
    groups = F.concat_ws(":", *(F.substring(digest, 4 * i + 1, 4) for i in range(8)))
    cyrillic, female = entity.rlike("[А-Яа-я]"), entity.rlike(rf"^(?:{FEMALE_TITLES})\b")
    first = None
    for (is_cyrillic, is_female), names in FIRST_NAMES.items():
        chosen = _pick(F.array(*map(F.lit, names)), number(F.lit(0)))
        match = (cyrillic == F.lit(is_cyrillic)) & (female == F.lit(is_female))
        first = F.when(match, chosen) if first is None else first.when(match, chosen)
    syllables = F.when(cyrillic, F.split(F.lit("бе ва го да ли ма но ри са то ки лу ме ни ро вес"), " "))
    syllables = syllables.otherwise(F.split(F.lit("ba den fel gor han ker lin mar nes ol per ros sen tal vin wes"), " "))
    surname = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4) + attempt), lambda i: _pick(syllables, number(i))), "")
    surname = F.concat(F.upper(F.substring(surname, 1, 1)), F.substring(surname, F.lit(2), F.char_length(surname)))
    name = F.when(F.instr(body, " ") > 0, F.concat_ws(" ", first, surname)).otherwise(surname)
    return F.concat(kept, F.when(kind == "ip", octets).when(kind == "ipv6", groups).when(kind == "name", name).otherwise(F.concat(shaped, ending)))


def entities_of(text: Column) -> Column:
    """All entities of a text, in order."""
    return F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))


def settle_collisions(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """Entities (identity, entity, kind) whose first surrogate is taken, with the attempt that is free.

    A surrogate is taken if it is itself an entity of the collection, or the surrogate of an
    entity with a smaller identity.  Each round moves the losers to their next attempt.
    """
    spark = entities.sparkSession
    entities.withColumn("attempt", F.lit(0)).write.parquet(f"{folder}/attempt-0")
    number = 0
    while True:
        current = spark.read.parquet(f"{folder}/attempt-{number}")
        placed = current.withColumn("new", identity_of(surrogate_of(F.col("entity"), F.col("kind"), F.col("attempt"), key), F.col("kind")))
        owners = placed.groupBy("new").agg(F.min("identity").alias("owner"), F.count("*").alias("claims"))
        taken = current.select(F.col("identity").alias("new"), F.lit(True).alias("original"))
        lost = owners.join(taken, "new", "left").where("claims > 1 OR original")
        if lost.isEmpty():
            return current.where("attempt > 0").select("identity", "attempt")
        moved = placed.join(lost, "new", "left").withColumn("moves", F.coalesce(F.col("original") | (F.col("identity") != F.col("owner")), F.lit(False)) & F.col("owner").isNotNull())
        number += 1
        moved.select("identity", "entity", "kind", (F.col("attempt") + F.col("moves").cast("int")).alias("attempt")).write.parquet(f"{folder}/attempt-{number}")


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, account and social security numbers,
    passwords, tokens, and names after a title in ``docs`` (doc_id, text, ...).

    Surrogates keep the format, the script and a name's gender.  Returns the input's columns
    with the new ``text``, and n_entities.  A null text stays null.
    """
    folder = new_run_dir(docs.sparkSession, "surrogates")
    found = docs.select(F.explode(F.array_distinct(entities_of(F.col("text")))).alias("entity")).distinct().withColumn("kind", kind_of(F.col("entity")))
    found = found.withColumn("identity", identity_of(F.col("entity"), F.col("kind"))).groupBy("identity").agg(F.min("entity").alias("entity"), F.min("kind").alias("kind"))
    later = settle_collisions(found, key, folder)

    docs = docs.drop("n_entities")
    columns = docs.columns
    attempt = lambda entity, kind: F.lit(0)
    if not later.isEmpty():
        mentions = docs.select("doc_id", F.explode(F.array_distinct(entities_of(F.col("text")))).alias("entity"))
        mentions = mentions.withColumn("identity", identity_of(F.col("entity"), kind_of(F.col("entity")))).join(later, "identity")
        attempts = mentions.select("doc_id", "identity", "attempt").distinct().groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts"))
        docs = docs.join(attempts, "doc_id", "left")
        attempt = lambda entity, kind: F.coalesce(F.element_at("_attempts", identity_of(entity, kind)), F.lit(0))

    def rebuilt(entities: Column) -> Column:
        def new(entity: Column) -> Column:
            return F.transform(F.array(kind_of(entity)), lambda kind: surrogate_of(entity, kind, attempt(entity, kind), key))[0]

        between = F.split(F.col("text"), ANY, -1)
        pieces = F.zip_with(between, F.transform(entities, new), lambda gap, entity: F.concat(gap, F.coalesce(entity, F.lit(""))))
        return F.struct(F.when(F.size(entities) == 0, F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"), F.size(entities).alias("n"))

    new = F.transform(F.array(entities_of(F.col("text"))), rebuilt)[0]
    docs = docs.withColumn("_new", new)
    kept = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in columns]
    return docs.select(*kept, F.greatest(F.coalesce("_new.n", F.lit(0)), F.lit(0)).cast("bigint").alias("n_entities"))

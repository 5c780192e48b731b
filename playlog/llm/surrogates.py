"""Personal data replaced by keyed surrogates of the same kind and form, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.scratch import stored

# What counts as personal data: (kind, pattern). An earlier kind wins where two begin at one place.
PATTERNS = [
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"),
    ("secret", r"(?<![\p{L}\p{N}])(?=[A-Za-z]*\d)[0-9A-Za-z]{20,}(?![\p{L}\p{N}])"),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"),
    ("number", r"(?<![\p{L}\p{N}])\+?\(?\d(?:[ ().-]{0,2}\d){8,18}(?![\p{L}\p{N}])"),
    ("person", r"(?<!\p{L})(?:(?:{titles})\.? )+{name}(?: {name})?"),
]
NAME = r"(?!(?:{titles})(?!\p{L}))\p{Lu}(?=\p{L}|['-]\p{L}{2})\p{L}*(?:['-]\p{L}{2,}){0,3}"
# Titles before names, by the gender they tell; x tells none.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "x": ["Dr", "Prof"],
}
# Surrogate first names by gender and script, and syllables that surnames are made of.
FIRST_NAMES = {
    "f-latin": ["Anna", "Clara", "Elena", "Ida", "Julia", "Laura", "Maria", "Nora", "Paula", "Rosa", "Sara", "Vera"],
    "m-latin": ["Adam", "Boris", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul"],
    "x-latin": ["Alex", "Charlie", "Jamie", "Kim", "Noa", "Robin", "Sam", "Toni"],
    "f-cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    "m-cyrillic": ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    "x-cyrillic": ["Валя", "Женя", "Саша", "Слава"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hol", "ka", "lin", "mo", "nes", "pi", "ro", "sel", "ta", "ver", "wi", "zan"],
    "cyrillic": ["ба", "ден", "во", "гар", "хол", "ка", "лин", "мо", "нес", "пи", "ро", "сел", "та", "вер", "ди", "зан"],
}
ANY_TITLE = "|".join(t for group in TITLES.values() for t in group)


def pattern(kind: str) -> str:
    return dict(PATTERNS)[kind].replace("{name}", NAME).replace("{titles}", ANY_TITLE)


ANY = "|".join(f"(?:{pattern(kind)})" for kind, _ in PATTERNS)
# A cheap test that every match of ANY passes.
HINT = r"@|\d{3}|\d[ ().-]{1,2}\d|\d[A-Za-z]|[A-Za-z]\d|" + ANY_TITLE
TITLE = rf"^(?:(?:{ANY_TITLE})\.? )+"


def draw(seed: Column, at: Column | int, below: Column | int) -> Column:
    """The number at position `at` of the stream that the 128 hex digits of `seed` give."""
    place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(31)) * 4 + 1
    return F.conv(F.substr(seed, place.cast("int"), F.lit(4)), 16, 10).cast("int") % below


def pick(seed: Column, at: Column | int, choices: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), draw(seed, at, len(choices)) + 1)


def picks(seed: Column, count: Column, choices: list[str]) -> Column:
    """`count` choices in a row, drawn independently."""
    return F.transform(F.sequence(F.lit(1), count), lambda i: pick(seed, i, choices))


def same_form(value: Column, seed: Column) -> Column:
    """The value with each digit and letter replaced by another of its sort; other characters stay.

    Positions count digits and letters only, so that one number written in two
    ways keeps its surrogate digits in both. Hexadecimal tokens stay hexadecimal.
    """
    letters = F.when(value.rlike("^[0-9A-Fa-f]{20,}$"), 6).otherwise(26)

    def replaced(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        return (
            F.when(c.rlike(r"\d"), draw(seed, at, 10).cast("string"))
            .when(c.rlike(r"\p{IsCyrillic}"), F.substring(pick(seed, at, SYLLABLES["cyrillic"]), 1, 1))
            .when(c.rlike(r"\p{Lu}"), F.char(draw(seed, at, letters) + 65))
            .when(c.rlike(r"\p{L}"), F.char(draw(seed, at, letters) + 97))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def added(seed: Column, count: Column, first: int, below: int) -> Column:
    """`count` characters, drawn from the `below` ones that begin with the code point `first`."""
    drawn = F.transform(F.sequence(F.lit(1), count), lambda i: F.char(draw(seed, i + 15, below) + first))
    return F.when(count > 0, F.array_join(drawn, "")).otherwise("")


def surrogate(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """What stands in for `value`; every third attempt adds to its length, so surrogates never run out.

    Names and e-mail addresses gain letters, numbers and tokens gain digits, and
    an IP address gains a port.
    """
    more = F.floor(attempt / 3).cast("int")
    host = F.regexp_extract(value, r"^(.*)(\.[^.]+)$", 1)
    made = F.when(kind == "email", F.concat(added(seed, more, 97, 26), same_form(host, seed), F.regexp_extract(value, r"\.[^.]+$", 0)))
    port = F.when(more > 0, F.concat(F.lit(":"), added(seed, more, 49, 9))).otherwise("")
    made = made.when(kind == "address", F.concat(F.concat_ws(".", *(draw(seed, i, 254) + 1 for i in range(4))), port))
    for group, names in FIRST_NAMES.items():
        made = made.when(kind == f"first-{group}", F.array_join(picks(seed, more + 1, names), "-"))
    for script, syllables in SYLLABLES.items():
        made = made.when(kind == f"last-{script}", F.initcap(F.array_join(picks(seed, more + 3, syllables), "")))
    return made.otherwise(F.concat(same_form(value, seed), added(seed, more, 48, 10)))


def canonical(kind: Column, value: Column) -> Column:
    """Equal for the ways of writing one entity: case never counts, nor do separators in numbers."""
    return F.when(kind == "number", F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def parts_of(match: Column) -> Column:
    """The replaceable parts of a match as (kind, value, before): a name's title stays as `before` its first part.

    A name without a title is of kind `name`; another place of its document tells which sort it is.
    """
    script = F.when(match.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.lit("x")
    for told in "mf":
        gender = F.when(match.rlike(rf"^(?:[\p{{L}}.]+ )*(?:{'|'.join(TITLES[told])})\.? "), told).otherwise(gender)
    title = F.regexp_extract(match, TITLE, 0)
    names = F.split(F.substr(match, F.length(title) + 1), " ")

    def part(kind: Column, value: Column, before: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), before.alias("before"))

    last = part(F.concat(F.lit("last-"), script), F.element_at(names, -1), F.when(F.size(names) > 1, " ").otherwise(title))
    first = part(F.concat(F.lit("first-"), gender, F.lit("-"), script), names[0], title)
    kind = F.lit("name")
    for name, _ in reversed(PATTERNS[:-1]):
        kind = F.when(match.rlike(f"^(?:{pattern(name)})$"), name).otherwise(kind)
    return F.when(match.rlike(TITLE), F.when(F.size(names) > 1, F.array(first, last)).otherwise(F.array(last))).otherwise(
        F.array(part(kind, match, F.lit("")))
    )


def with_names(found: Column) -> Column:
    """The pattern of a text's personal data: that of all texts, and the names that `found` has after titles."""
    titled = F.filter(found, lambda m: m.rlike(TITLE))
    names = F.array_distinct(F.flatten(F.transform(titled, lambda m: F.split(F.regexp_replace(m, TITLE, ""), " "))))
    known = F.concat(F.lit(ANY + r"|(?<!\p{L})(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, known).otherwise(ANY)


def same_names(parts: DataFrame) -> DataFrame:
    """`parts` with one kind for each name of a document, whether a title, a first name or nothing stands before it."""
    is_name = F.col("kind").rlike("^(?:first|last)-|^name$")
    told = parts.where(is_name & (F.col("kind") != "name")).groupBy("_row", "canon").agg(F.min("kind").alias("kind"))
    names = parts.where(is_name).drop("kind").join(told, ["_row", "canon"])
    return parts.where(~is_name).unionByName(names)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canon, attempt) for each distinct entity, such that no two of a kind get one surrogate.

    A surrogate must not be another entity of the corpus either. Entities that
    fail draw again from the next attempt's stream; the first in order keeps its
    own, so the result depends on the entities and the key alone. As surrogates
    grow with the attempts, all entities find one.
    """
    settled = stored(entities.select("kind", "canon").distinct().withColumn("attempt", F.lit(0)), "entities")
    originals = settled.select("kind", F.col("canon").alias("new"), F.lit(True).alias("real"))
    while True:
        drawn = settled.withColumn("new", canonical(F.col("kind"), surrogate(F.col("kind"), F.col("canon"), seed_of(key), F.col("attempt"))))
        order = Window.partitionBy("kind", "new").orderBy("attempt", "canon")
        judged = drawn.withColumn("again", F.row_number().over(order) > 1).join(originals, ["kind", "new"], "left")
        judged = stored(judged.select("kind", "canon", "attempt", (F.col("again") | F.col("real").isNotNull()).alias("again")), "entities")
        if judged.where("again").isEmpty():
            return judged.drop("again")
        settled = judged.select("kind", "canon", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def seed_of(key: str) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), "kind", "canon", F.col("attempt").cast("string")), 512)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced, kinds), one row per input row, in any order.

    E-mail and IP addresses, telephone, card and other long numbers, access
    tokens and names after a title are replaced by surrogates that depend on
    `key`, and a name that a title stands before once is replaced throughout its
    document. A surrogate has its original's form: digits stay digits, letters
    keep their case and script, first names keep their gender. The same entity
    gets the same surrogate in all documents and spellings (a name, where its
    documents tell the same of it), and different ones get different surrogates.
    `kinds` lists what was replaced in order of place. Null texts stay null;
    repeated rows are treated alike.
    """
    text = F.col(text_col)
    likely = F.coalesce(text.rlike(HINT), F.lit(False))
    found = F.when(likely, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.coalesce(F.size(found) > 0, F.lit(False)).alias("_hit"))
    clean = rows.where("not _hit").select(F.col("_id").alias(id_col), F.col("_text").alias(text_col), F.lit(0).alias("n_replaced"), F.array().cast("array<string>").alias("kinds"))

    hits = docs.where(likely).select(F.col(id_col).alias("_id"), text.alias("_text"), found.alias("found")).where(F.size("found") > 0)
    sought = hits.withColumn("any", with_names(F.col("found")))
    every = F.when(F.col("any") == ANY, F.col("found")).otherwise(F.regexp_extract_all("_text", F.col("any"), F.lit(0)))
    cut = sought.select("_id", F.split("_text", F.col("any"), -1).alias("gaps"), every.alias("found"))
    cut = stored(cut.withColumn("_row", F.monotonically_increasing_id()), "cut-texts")
    matches = cut.select("_row", F.posexplode("found").alias("at", "match"))
    parts = matches.select("_row", "at", F.posexplode(parts_of(F.col("match"))).alias("part", "p")).select("_row", "at", "part", "p.*")
    parts = stored(parts.withColumn("canon", canonical(F.col("kind"), F.col("value"))), "entity-parts")
    # Both sides are stored tables, so Spark can split an entity that very many documents share.
    parts = stored(same_names(parts), "named-parts")
    known = parts.join(assign(parts, key), ["kind", "canon"])
    name = F.col("kind").rlike("^(?:first|last)-")
    base = F.when(name | (F.col("kind") == "address"), F.col("canon")).otherwise(F.col("value"))
    new = known.withColumn("new", F.concat("before", surrogate(F.col("kind"), base, seed_of(key), F.col("attempt"))))
    by_match = new.groupBy("_row", "at").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "new"))), lambda p: p["new"]), "").alias("new"),
        F.regexp_extract(F.first("kind"), r"^(?:first|last)?-?(\w*)", 1).alias("kind"),
        F.max(name).alias("person"),
    )
    by_row = by_match.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("at", "new", F.when(F.col("person"), "person").otherwise(F.col("kind")).alias("kind")))).alias("new")
    )
    filled = F.zip_with("gaps", F.transform("new", lambda m: m["new"]), lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    changed = cut.join(by_row, "_row").select(
        F.col("_id").alias(id_col), F.array_join(filled, "").alias(text_col), F.size("new").alias("n_replaced"), F.transform("new", lambda m: m["kind"]).alias("kinds")
    )
    return clean.unionByName(changed)

"""Personal data replaced by surrogates that keep a text readable.

Everything here is a column expression; texts never leave the JVM.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import run_dir, table_path

MALE_TITLES, FEMALE_TITLES = r"(?:Mr\.?|Herr|Monsieur|Señor|Господин)", r"(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа)"
NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)*"
#: Days and months that English and German write like names; they end a name.
CALENDAR_WORDS = (
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|January|February|March|April|May|June|July|August|September|October|November|December"
    "|Montag|Dienstag|Mittwoch|Donnerstag|Freitag|Samstag|Sonntag|Januar|Februar|März|Mai|Juni|Juli|Oktober|Dezember"
)
#: What may stand between two digits of a phone number.
_GAP = r"(?:[ ./-]?\(?|\)[ -]?| [/-] )"
_DATE = r"(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}|[12][0-9]{3}[./-][0-9]{1,2}[./-][0-9]{1,2})(?![0-9])"
#: Phone numbers: international, with an area code in brackets, after a word for
#: phone, with a leading zero, in the 3-3-4 form, and other groups joined by dashes.
PHONES = [
    rf"\+1(?:{_GAP}[0-9]){{10}}(?![0-9])",
    rf"\+[0-9](?:{_GAP}[0-9]){{6,14}}(?![0-9])",
    r"(?:(?<![0-9])[0-9][ -]?)?\((?!(?:19|20)[0-9]{2}\))[0-9]{2,5}\)(?:[ ./-]?[0-9]){6,9}(?![0-9])",
    rf"(?=[0-9])(?<=\b(?iu:tel|telephone|phone|mobile|cell|fax|telefon|mobil|handy|téléphone|teléfono|móvil|тел|телефон)[.:]{{0,2}} ?)[0-9](?:{_GAP}[0-9]){{5,13}}(?![0-9])",
    rf"(?=[0-9])(?<![0-9A-Za-z.,/-])(?!{_DATE})(?:"
    rf"00[1-9](?:{_GAP}[0-9]){{7,13}}|0[1-9](?:{_GAP}[0-9]){{7,10}}"
    r"|(?:[18][ .-]?)?[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{2}[ .-]?[0-9]{2}"
    r"|(?=(?:-?[0-9]){9,12}(?![0-9-]))[0-9]{2,5}(?:-[0-9]{2,8}){1,4})(?![0-9A-Za-z])",
]
#: What is replaced, the first kind that fits first. A person is a title with up to
#: three names; the names are then replaced without the title too.
ENTITIES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": "|".join(PHONES),
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])",
    "person": rf"(?:{MALE_TITLES}|{FEMALE_TITLES}) {NAME}(?: (?!(?:{CALENDAR_WORDS})(?![\p{{L}}\p{{M}}-])){NAME}){{0,2}}",
}
ANY_ENTITY = "|".join(ENTITIES.values())
#: Calling codes, which phone numbers keep, as they do a leading zero.
_CALLING_CODE = r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|0)"
#: Given names by gender and script, and the parts that further ones are made of.
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Martin", "Oscar", "Simon"],
    ("female", "latin"): ["Alma", "Clara", "Diana", "Emma", "Julia", "Laura", "Nora", "Vera"],
    ("male", "cyrillic"): ["Антон", "Борис", "Иван", "Олег", "Павел", "Роман"],
    ("female", "cyrillic"): ["Алла", "Вера", "Дарья", "Ирина", "Мария", "Ольга"],
}
_SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
_ENDINGS = {("male", "latin"): "nrsk", ("female", "latin"): "a", ("male", "cyrillic"): "нрмк", ("female", "cyrillic"): "а"}
#: Characters and what replaces them, the first class that fits first. Letters of
#: scripts without an alphabet here become Latin ones.
_LATIN = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {
    "[0-9]": "0123456789",
    r"[\p{Ll}&&\p{IsLatin}]": _LATIN, r"[\p{Lu}&&\p{IsLatin}]": _LATIN.upper(),
    r"[\p{Ll}&&\p{IsCyrillic}]": "абвгдежзиклмнопрстуф", r"[\p{Lu}&&\p{IsCyrillic}]": "АБВГДЕЖЗИКЛМНОПРСТУФ",
    r"[\p{Ll}&&\p{IsGreek}]": "αβγδεζηθικλμνξοπρστυφχψω", r"[\p{Lu}&&\p{IsGreek}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"[\p{Ll}&&\p{IsArmenian}]": "աբգդեզէըթժիլխծկհձղճմ", r"[\p{Lu}&&\p{IsArmenian}]": "ԱԲԳԴԵԶԷԸԹԺԻԼԽԾԿՀՁՂՃՄ",
    r"\p{Lu}": _LATIN.upper(), r"\p{L}": _LATIN,
}
#: Turns after which numbers that find no free surrogate of their length get longer.
LONGER_FROM = 8


def _draw(seed: Column, place: Column | int, size: int) -> Column:
    """A number below ``size`` that the keyed seed fixes for a place."""
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(size)).cast("int")


def _pick(choices: str | list[str], seed: Column, place: Column | int) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _draw(seed, place, len(choices)) + 1)


def _respelled(text: Column, seed: Column) -> Column:
    """Every digit and letter replaced by one of its kind, case and script."""

    def other(char: Column, at: Column) -> Column:
        new = char
        for kind, alphabet in reversed(_ALPHABETS.items()):
            new = F.when(char.rlike(kind), F.substring(F.lit(alphabet), _draw(seed, at, len(alphabet)) + 1, F.lit(1))).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _longer(text: Column, by: int) -> Column:
    return F.concat(text, F.repeat(F.right(text, F.lit(1)), max(0, by)))


def _given_name(gender: str, script: str, seed: Column, turn: int) -> Column:
    """A listed name in the first turn, then made-up ones, longer in every turn."""
    if not turn:
        return _pick(GIVEN_NAMES[gender, script], seed, 0)
    letters = [_pick(_SYLLABLES[script][i % 2], seed, i) for i in range(2 * turn + 2)]
    ending = _pick(_ENDINGS[gender, script], seed, len(letters))
    return F.initcap(F.concat(*(letters if gender == "male" else letters[:-1]), ending))


def surrogate(kind: Column, value: Column, key: str, turn: int) -> Column:
    """Replacement of an item in attempt ``turn``, of the same kind and format.

    The space of later turns is larger, so each item finds one of its own."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(value), F.lit(turn)), 256)
    more = F.lit("") if turn < 2 else F.concat(F.lit("."), F.substring(seed, 1, 2 * turn))
    user = F.substring_index(value, "@", 1)
    email = F.concat(_respelled(user, seed), more, F.lit("@"), _pick(["example.com", "example.org", "example.net"], seed, 0))
    code = F.regexp_extract(value, _CALLING_CODE, 0)
    phone = F.concat(code, _respelled(_longer(F.substring(value, F.length(code) + 1, F.length(value)), turn - LONGER_FROM), seed))
    address = F.array_join(F.transform(F.split(value, r"\."), lambda _, at: _draw(seed, at, 256).cast("string")), ".")
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    given = lambda gender: F.when(cyrillic, _given_name(gender, "cyrillic", seed, turn)).otherwise(_given_name(gender, "latin", seed, turn))
    return (
        F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "address", address)
        .when(kind == "male", given("male")).when(kind == "female", given("female"))
        .when(kind == "family", _respelled(_longer(value, turn - 1), seed)).otherwise(_respelled(_longer(value, turn - LONGER_FROM), seed))
    )


def _kind(value: Column) -> Column:
    """Kind of an entity found in a text."""
    kinds = F.when(value.contains("@"), "email").when(value.rlike(r"^\p{L}"), "person")
    return kinds.when(value.rlike(f"^{ENTITIES['address']}$"), "address").when(value.rlike(f"^{ENTITIES['card']}$"), "card").otherwise("phone")


def _items(entity: Column) -> Column:
    """What needs a surrogate in an entity: itself or, of a person, each name.

    An item is its kind, a colon and its text. The last name is the family's."""
    names = F.split(entity, " ")
    gender = F.when(entity.rlike(f"^{FEMALE_TITLES} "), "female").otherwise("male")
    named = F.transform(names, lambda name, at: F.concat(F.when(at == F.size(names) - 1, "family").otherwise(gender), F.lit(":"), name))
    return F.when(_kind(entity) == "person", F.slice(named, 2, 3)).otherwise(F.array(F.concat(_kind(entity), F.lit(":"), entity)))


def assign_surrogates(items: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``item``, no two alike and none a real value.

    Of items that draw the same surrogate the smallest gets it; the others, and
    those that drew a real value, draw again until all have one of their own."""
    spark, path = items.sparkSession, run_dir(items.sparkSession, "surrogates")
    value = F.expr("substring(item, instr(item, ':') + 1)")
    items.select("item", F.substring_index("item", ":", 1).alias("kind"), value.alias("value")).distinct().write.parquet(f"{path}/values")
    real = spark.read.parquet(f"{path}/values")
    waiting, taken, turn = real, None, 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, turn))
        free = drawn.join(real.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if taken is not None:
            free = free.join(taken.select("surrogate"), "surrogate", "left_anti")
        free.groupBy("surrogate").agg(F.min("item").alias("item")).write.parquet(f"{path}/taken/turn={turn}")
        taken = spark.read.parquet(f"{path}/taken").select("item", "surrogate")
        waiting = real.join(taken.select("item"), "item", "left_anti")
        turn += 1
        if waiting.isEmpty():
            return taken


def _with_names(surrogates: Column) -> Column:
    """Pattern of all entities and of the document's known names without a title."""
    names = F.filter(F.map_keys(surrogates), lambda item: item.rlike("^(?:family|male|female):"))
    name = F.concat(F.lit("(?:"), F.array_join(F.transform(names, lambda item: F.substring_index(item, ":", -1)), "|"), F.lit(r")(?=s?(?![\p{L}\p{M}\p{N}]))"))
    known = F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}\p{M}\p{N}])"), name, F.lit("(?: "), name, F.lit(")*"))
    return F.when(F.size(names) > 0, known).otherwise(ANY_ENTITY)


def _replaced(entity: Column, surrogates: Column) -> Column:
    """An entity with its surrogates in place. A person keeps the title."""
    names = F.split(entity, " ")
    female = entity.rlike(f"^{FEMALE_TITLES} ")
    titled = female | entity.rlike(f"^{MALE_TITLES} ")
    of = lambda kind, name: F.element_at(surrogates, F.concat(F.lit(f"{kind}:") if isinstance(kind, str) else kind, name))

    def renamed(name: Column, at: Column) -> Column:
        given = F.when(female, F.coalesce(of("female", name), of("male", name))).otherwise(F.coalesce(of("male", name), of("female", name)))
        family = of("family", name)
        new = F.when(at == F.size(names) - 1, F.coalesce(family, given)).otherwise(F.coalesce(given, family))
        return F.when(titled & (at == 0), name).otherwise(new)

    person = F.array_join(F.transform(names, renamed), " ")
    return F.when(_kind(entity) == "person", person).otherwise(of(F.concat(_kind(entity), F.lit(":")), entity))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Documents with surrogates in ``text`` and, last, ``n_entities`` replaced.

    The same entity gets the same surrogate in every document. A person named
    with a title is replaced wherever the document has one of the names, and keeps
    the same surrogate names there. ``key`` should be secret: who knows it can test
    guesses. Null texts and texts without an entity stay as they are. Rows that
    share a ``doc_id``, or have none, are replaced alike. Other columns are kept;
    one named ``n_entities`` is replaced.
    """
    columns = [name for name in docs.columns if name != "n_entities"]
    row = docs.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row"))
    text = F.col("row.text")
    has = F.coalesce(text.rlike(ANY_ENTITY), F.lit(False))
    found = row.where(has)
    items = F.flatten(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))), _items))
    held = found.select(F.col("row.doc_id").alias("doc"), F.explode(F.array_distinct(items)).alias("item"))
    maps = held.join(assign_surrogates(held.select("item"), key), "item").groupBy("doc").agg(
        F.map_from_entries(F.collect_set(F.struct("item", "surrogate"))).alias("surrogates")
    ).withColumn("pattern", _with_names(F.col("surrogates")))
    entities = F.regexp_extract_all(text, F.col("pattern"), F.lit(0))
    parts = F.zip_with(F.split(text, F.col("pattern"), -1), F.col("entities"), lambda before, entity: F.concat(before, F.coalesce(_replaced(entity, F.col("surrogates")), F.lit(""))))
    matched = found.join(maps, F.col("row.doc_id").eqNullSafe(F.col("doc"))).withColumn("entities", entities)
    replaced = matched.select("row", F.array_join(parts, "").alias("new"), F.size("entities").cast("long").alias("n"))
    both = replaced.union(row.where(~has).select("row", text, F.lit(0).cast("long")))
    return both.select(*[F.col("new").alias("text") if name == "text" else F.col(f"row.`{name}`").alias(name) for name in columns], F.col("n").alias("n_entities"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced.

    The key comes from the setting ``spark.barsmith.surrogateKey``. Without it each run
    draws a key of its own, so surrogates of different runs don't match."""
    key = spark.conf.get("spark.barsmith.surrogateKey", None) or token_hex(32)
    return replace_entities(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), key)

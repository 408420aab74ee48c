"""Personal data replaced by surrogates, in DataFrame operations alone.

Mail and network addresses, phone, card and account numbers, secrets and names are found by patterns.
Each gets a replacement of its own kind, derived from a keyed hash: a phone number keeps its punctuation,
a given name its gender and script. The same value gets the same surrogate in every document, however
it is punctuated, so mentions still refer to each other. Where a document names a person in full, its other
capitalised words are compared with the names, as later mentions often have only one. Surrogates of different values are compared over the whole
corpus, and those that clash with each other or with a real value are drawn again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import ROW_KEY, row_key

FEMALE = "Alice Anna Anne Barbara Carmen Claire Elena Elizabeth Emily Emma Eva Irina Jane Julia Laura Lucy Maria Marie Mary Monika Olga Patricia Sarah Sofia Susan Ursula Анна Елена Ирина Мария Ольга Татьяна"
MALE = "Alexander Andreas Antonio Carlos Charles David Hans Henri Ivan James Jean John José Juan Karl Luis Manuel Michael Paul Peter Pierre Robert Sergei Stefan Thomas Wolfgang Александр Алексей Дмитрий Иван Сергей Николай"
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sra господин госпожа"
#: Draws in the form of the original; later ones are longer, so that there are always enough.
SAME_FORM = 10

_GIVEN = "|".join(f"{FEMALE} {MALE}".split())
_TITLED = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(TITLES.split())})\.? "
_NAME = r"\p{Lu}\p{Ll}+"
_KEY = r"""(?i:token|password|passwd|secret|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
#: Kinds with their patterns; where several could start at the same character, the first one counts.
PATTERNS = {
    "mail": r"[\p{L}\p{N}_%+'-][\p{L}\p{N}._%+'-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": rf"""(?=[A-Za-z0-9+/_.=-]{{8}})(?<=[\s=:"'])(?<={_KEY})[A-Za-z0-9+/_.=-]{{8,}}|"""
    r"""(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,})""",
    "address": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}.,-])(?:\d{4}[ -]){3}\d{4}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}.,-])\d{13,19}(?![\p{L}\p{N}])",
    "person": r"(?<![\p{L}\p{N}.-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}])\+\d(?:\)?[ .-]?\(?\d){6,32}+\)?(?![\p{L}\p{N}])|(?<![\p{L}\p{N}.-])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?![\p{L}\p{N}-])",
    "given": rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}])(?:{_GIVEN})(?= {_NAME})",
    "surname": rf"(?=\p{{Lu}}\p{{Ll}})(?<= )(?:(?<={_TITLED})|(?<={_TITLED}\p{{Lu}}\p{{Ll}}{{1,20}} )|(?<=(?<![\p{{L}}\p{{N}}])(?:{_GIVEN}) )){_NAME}",
}
#: Nothing starts in the middle of a word, which spares most characters the patterns.
ANY = r"(?<!\p{L})(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
_CAPITALISED = rf"(?<![\p{{L}}\p{{N}}]){_NAME}(?![\p{{L}}\p{{N}}])"
_NAMES = ("female", "male", "surname")
_NUMBERS = ("account", "card", "person", "phone")
_LATIN = "ba do ke li mo nu ra se ti va wen zo fer gan hol mir".split()
_CYRILLIC = "ба до ке ли мо ну ра се ти ва вен зо фер ган хол мир".split()


def _kind(value: Column, before: Column) -> Column:
    """The kind of a match, from its own form; names are what is left."""
    given = F.when(value.isin(FEMALE.split()), "female").when(value.isin(MALE.split()), "male")
    forms = {"mail": "@", "address": r"^\d{1,3}(\.\d{1,3}){3}$", "person": r"^\d{3}-\d{2}-\d{4}$", "phone": r"^\+|^\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}$"}
    secret = before.rlike(f"{_KEY}$") & value.rlike("^[A-Za-z0-9+/_.=-]{8,}$")
    kind = F.when(value.rlike(f"^(?:{PATTERNS['mail']})$"), "mail").when(secret, "secret")
    for name, form in forms.items():
        kind = kind.when(value.rlike(form), name)
    kind = kind.when(value.rlike(r"^[\d -]+$"), "card").when(value.rlike(r"^[A-Z]{2}\d{2}[ A-Z0-9]+$") & ~value.startswith("AKIA"), "account")
    return kind.when(value.rlike(r"[\d_-]"), "secret").otherwise(F.coalesce(given, F.lit("surname")))


def mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(row_key, at, value, kind, entity)`` of everything found; ``entity`` is the same however it is written."""
    found = docs.select(
        row_key(docs).alias("row_key"),
        F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)).alias("values"),
        docs[text].alias("text"),
    ).where(F.size("values") > 0)
    before = F.transform(F.split("text", ANY), lambda piece: F.right(piece, F.lit(24)))
    each = found.select("row_key", F.posexplode(F.arrays_zip("values", before.alias("before"))).alias("at", "m")).where("m.values is not null")
    value, kind = F.col("m.values"), _kind(F.col("m.values"), F.col("m.before"))
    known = each.select("row_key", "at", value.alias("value"), kind.alias("kind"))
    compact = F.upper(F.regexp_replace("value", r"[^A-Za-z0-9]", ""))
    entity = F.when(F.col("kind").isin(*_NUMBERS), compact).when(F.col("kind") == "mail", F.lower("value")).otherwise(F.col("value"))
    return known.withColumn("entity", entity)


def _drawn(key: str, attempt: int) -> Column:
    """The surrogate of ``kind`` and ``entity`` in an attempt; numbers come as plain digits and letters."""
    entity, kind = F.col("entity"), F.col("kind")
    longer = max(0, attempt + 1 - SAME_FORM)
    noise = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    digits = F.translate(noise, "abcdef", "172839")
    # the country, the card's brand and every letter stay
    number = F.array_join(
        F.transform(F.split(entity, ""), lambda c, i: F.when((i > 0) & c.rlike(r"\d"), F.substring(digits, i % 64 + 1, F.lit(1))).otherwise(c)), ""
    )
    number = F.concat(number, F.right(digits, F.lit(2 * longer)))
    octets = [(F.conv(F.substring(noise, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(min(4 + longer, 32))]
    size = F.length(entity) + 2 * longer
    secret = F.substring(F.repeat(noise, F.ceil(size / 64).cast("int")), F.lit(1), size)

    def syllables(parts: list[str]) -> Column:
        pick = lambda i: F.get(F.array(*map(F.lit, parts)), F.conv(F.substring(noise, i, F.lit(1)), 16, 10).cast("int"))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(min(4 + attempt, 60))), pick), ""))

    cyrillic = entity.rlike(r"^\p{IsCyrillic}")
    name = F.when(cyrillic, syllables(_CYRILLIC)).otherwise(syllables(_LATIN))
    ending = F.when(kind == "female", F.when(cyrillic, "на").otherwise("na")).when(kind == "male", F.when(cyrillic, "н").otherwise("n")).otherwise("")
    return (
        F.when(kind.isin(*_NUMBERS), number)
        .when(kind == "mail", F.concat(F.lower(syllables(_LATIN)), F.lit("."), F.substring(digits, 61, 2), F.lit("@example.org")))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "secret", F.when(entity.rlike("[a-z]"), secret).otherwise(F.upper(secret)))
        .otherwise(F.concat(name, ending))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for distinct ``entities (kind, entity)``; no two of a kind share one.

    Nor is a surrogate equal to a real value of its kind. Of values that draw the same, the smallest
    keeps it and the others draw again. Where few values have the form of the original, such as a number
    of a few digits, what is left after ``SAME_FORM`` draws gets longer surrogates.
    """
    entities = entities.checkpoint()
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    left, taken = entities, None
    for attempt in count():
        used = real if taken is None else real.unionByName(taken.select("kind", "surrogate"))
        drawn = left.withColumn("surrogate", _drawn(key, attempt)).join(used, ["kind", "surrogate"], "left_anti")
        won = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate")
        taken = (won if taken is None else taken.unionByName(won)).checkpoint()
        left = left.join(taken, ["kind", "entity"], "left_anti").checkpoint()
        if left.isEmpty():
            return taken


def _written(value: Column, surrogate: Column) -> Column:
    """Digits and letters of a number's surrogate in the places where the original has them, and what is left at the end."""
    empty = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def add(done: Column, char: Column) -> Column:
        own = char.rlike("[A-Za-z0-9]")
        drawn = F.when(own, F.substring(surrogate, done["next"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(done["out"], drawn).alias("out"), (done["next"] + own.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), empty, add, lambda done: F.concat(done["out"], F.substring(surrogate, done["next"], F.length(surrogate))))


def _renamed(piece: Column, names: Column) -> Column:
    """The piece with each capitalised word that is one of the names replaced."""
    words = F.transform(F.regexp_extract_all(piece, F.lit(f"({_CAPITALISED})"), F.lit(1)), lambda word: F.coalesce(names[word], word))
    between = F.split(piece, _CAPITALISED)
    return F.array_join(F.zip_with(between, words, lambda text, word: F.concat(text, F.coalesce(word, F.lit("")))), "")


def _count_names(piece: Column, names: Column) -> Column:
    words = F.regexp_extract_all(piece, F.lit(f"({_CAPITALISED})"), F.lit(1))
    return F.size(F.filter(words, lambda word: names[word].isNotNull()))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns with surrogates in ``text``, and ``n_replaced``, how many there are.

    A null text stays null with 0 replaced, and a text without personal data stays as it is. The same
    ``key`` gives the same surrogates for the same corpus; keep it secret. An input column named
    ``n_replaced`` is overwritten.
    """
    found = mentions(docs, text).checkpoint()
    surrogates = assign_surrogates(found.select("kind", "entity").distinct(), key)
    written = F.when(F.col("kind").isin(*_NUMBERS), _written(F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    each = found.join(surrogates, ["kind", "entity"]).select(F.col("row_key").alias(ROW_KEY), F.struct("at", written.alias("new")).alias("one"), F.when(F.col("kind").isin(*_NAMES), F.struct("value", "surrogate")).alias("name"))
    by_row = each.groupBy(ROW_KEY).agg(F.array_sort(F.collect_set("one")).alias("__new"), F.map_from_entries(F.collect_set("name")).alias("__names"))
    pieces = F.split(F.col(f"`{text}`"), ANY)
    names, named = F.col("__names"), F.size("__names") > 0
    others = F.when(named, F.transform(pieces, lambda piece: _renamed(piece, names))).otherwise(pieces)
    n_others = F.when(named, F.aggregate(pieces, F.lit(0), lambda n, piece: n + _count_names(piece, names))).otherwise(0)
    rebuilt = F.array_join(F.zip_with(others, "__new", lambda piece, one: F.concat(piece, F.coalesce(one["new"], F.lit("")))), "")
    joined = docs.withColumn(ROW_KEY, row_key(docs)).join(by_row, ROW_KEY, "left")
    replaced = F.when(F.col("__new").isNull(), F.col(f"`{text}`")).otherwise(rebuilt)
    kept = [replaced.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    return joined.select(*kept, F.when(F.col("__new").isNull(), 0).otherwise(F.size("__new") + n_others).alias("n_replaced"))

"""Personal data replaced by keyed surrogates of the same kind, with DataFrame operations alone.

A surrogate keeps its entity's format: digits stay digits, capitals stay
capitals, vowels stay vowels, and letters stay in their script. Each character
moves within its own set by an amount that depends on the key and on the
characters before it, once forwards and once backwards. That is reversible, so
distinct entities get distinct surrogates, and an entity gets the same one in every
text. Common given names are exchanged among names of the same gender and script.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.llm.spans import matches

# Given names that stand for each other, by script and gender.
GIVEN_NAMES = {
    "latin, women": ("Anna", "Maria", "Laura", "Julia", "Sarah", "Emma", "Elena", "Claire", "Sofia", "Marie", "Alice", "Lucia"),
    "latin, men": ("Thomas", "David", "Martin", "Daniel", "Peter", "Paul", "Lucas", "Carlos", "Pierre", "James", "John", "Miguel"),
    "cyrillic, women": ("Анна", "Мария", "Елена", "Ольга", "Ирина", "Наталья"),
    "cyrillic, men": ("Иван", "Сергей", "Андрей", "Дмитрий", "Павел", "Алексей"),
    "greek, women": ("Μαρία", "Ελένη", "Σοφία", "Άννα"),
    "greek, men": ("Γιώργος", "Νίκος", "Γιάννης", "Κώστας"),
}
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Г-н", "Г-жа", "Κος", "Κα")
# Characters that stand for each other.
SETS = ("0123456789", "aeiouy", "AEIOUY", "bcdfghjklmnpqrstvwxz", "BCDFGHJKLMNPQRSTVWXZ", "áàâäãéèêëíìîïóòôöõúùûü", "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ",
        "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")

EMAIL = r"(?=[A-Za-z0-9._%+-])(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PART = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?=\d)(?<![\d.])(?:{PART}\.){{3}}{PART}(?!\d|\.\d)"
PHONE = r"(?=\+)(?<![\d+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)"
NUMBER = r"(?=\d)(?<![\d])\d{4}(?:[ -]?\d{4}){2}(?:[ -]?\d{1,4}){0,2}(?!\d)"
# Forms of telephone numbers without a country code.
NATIONAL = (
    r"(?:\d[ -]?)?\(\d{2,5}\)[ -]?(?:\d{3}[ .-]?\d{4}|\d{3}[ -]\d\d[ -]\d\d|\d{6,8}|\d{2,4}[ -]\d{4}|\d\d(?:[ -]\d\d){2,3})",
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    r"0\d{1,4}[ /-](?:\d{6,8}|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d\d){2,3})",
    r"00\d{1,3}(?:[ -]\d{2,4}){3,5}",
    r"[6-9]\d\d(?:[ -]\d{3}[ -]\d{3}|(?:[ -]\d\d){3})",
    r"\d{3}[ -]\d{7}",
)
# Forms of identity, tax, insurance, card and account numbers.
IDENTITY = (
    r"\d{3}[ -]\d\d[ -]\d{4}",
    r"\d{3}-\d{3}-\d{3}[ -]\d\d",
    r"\d{3}\.\d{3}\.\d{3}-\d\d",
    r"[12] \d\d \d\d (?:\d\d|2[AB]) \d{3} \d{3}(?: \d\d)?",
    r"\d{4}[ -]\d{6}(?:[ -]\d{5})?",
    r"(?:\d{8}|[XYZ]-?\d{7})-?[A-Z]",
    r"[A-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D]",
    r"[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]",
    r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2}(?: ?\d{4}){1,5}(?: ?[A-Z0-9]{1,3})?",
    r"\d{9,11}",
)
SHORT = rf"(?=[(\dA-Z])(?<![\p{{L}}\d])(?<!\d[.,])(?:{'|'.join(NATIONAL + IDENTITY)})(?![\p{{L}}\d]|[.,]\d)"
NAME = rf"(?=\p{{Lu}})(?<=\b(?:{'|'.join(TITLES)})\.? )\p{{Lu}}[\p{{Ll}}]+(?:[ -]\p{{Lu}}[\p{{Ll}}]+)?"
GIVEN = rf"(?=\p{{Lu}})(?<![\p{{L}}])(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)})(?![\p{{L}}])(?: \p{{Lu}}\p{{Ll}}+)?"
ENTITY = "|".join(f"(?:{p})" for p in (EMAIL, ADDRESS, PHONE, NUMBER, SHORT, NAME, GIVEN))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _moved(text: Column, key: str) -> Column:
    """Each character moved within its set by a keyed hash of its place, the length and what stands before it."""

    def one(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        shift = F.xxhash64(F.lit(key), F.length(text), F.substring(text, F.lit(1), i - 1))
        out = char
        for members in SETS:
            place = F.instr(F.lit(members), char)
            out = F.when(place > 0, F.substring(F.lit(members), (F.pmod(place - 1 + shift, F.lit(len(members))) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")


def _mixed(text: Column, key: str) -> Column:
    """``text`` moved forwards and backwards, so that every character depends on all others."""
    return F.reverse(_once(F.reverse(_moved(text, key + "/1")), lambda t: _moved(t, key + "/2")))


def _addresses(text: Column, key: str) -> Column:
    """An IPv4 address with each part moved within 0 to 255 by a hash of the others, the last first."""

    def moved(parts: Column, i: int) -> Column:
        others = [F.get(parts, F.lit(j)) for j in range(4) if j != i]
        new = F.pmod(F.get(parts, F.lit(i)) + F.xxhash64(F.lit(key), *others), F.lit(256)).cast("int")
        return F.array(*others[:i], new, *others[i:])

    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    for i in (3, 2, 1, 0, 3):
        parts = _once(parts, lambda p, i=i: moved(p, i))
    return F.array_join(F.transform(parts, lambda p: p.cast("string")), ".")


def _exchange(key: str) -> Column:
    """A map from each common given name to another of its gender and script, in an order set by the key."""
    import hashlib

    pairs = []
    for names in GIVEN_NAMES.values():
        ring = sorted(names, key=lambda n: hashlib.sha256(f"{key}/{n}".encode()).digest())
        pairs += zip(ring, ring[1:] + ring[:1])
    return F.create_map(*(F.lit(x) for pair in pairs for x in pair))


def _names(text: Column, key: str) -> Column:
    """A name word by word: common given names exchanged, others moved until they aren't common given names."""
    given = _exchange(key)

    def one(word: Column) -> Column:
        moved = _once(_mixed(word, key), lambda m: F.when(F.map_contains_key(given, m), _mixed(m, key)).otherwise(m))
        return F.coalesce(F.try_element_at(given, word), moved)

    return F.array_join(F.transform(F.split(text, " "), one), " ")


def surrogate(entity: Column, key: str) -> Column:
    """What stands for ``entity``, a match of ENTITY; of an e-mail address the last part of the domain stays."""
    name, end = F.regexp_extract(entity, r"^(.*)(\.[^.]*)$", 1), F.regexp_extract(entity, r"^(.*)(\.[^.]*)$", 2)
    return (F.when(entity.contains("@"), F.concat(_once(name, lambda n: _mixed(n, key)), end))
            .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _addresses(entity, key))
            .when(entity.rlike(r"^\+"), F.concat(F.regexp_extract(entity, r"^\+\d+", 0), _once(F.regexp_replace(entity, r"^\+\d+", ""), lambda n: _mixed(n, key))))
            .when(entity.rlike(r"\d"), _mixed(entity, key))
            .otherwise(_names(entity, key)))


def entities(docs: DataFrame, key: str) -> DataFrame:
    """The distinct entities of ``docs`` (text) and their surrogates: entity, surrogate."""
    found = docs.where(F.col("text").rlike(ENTITY)).select(F.explode(matches(F.col("text"), ENTITY)).alias("entity")).distinct()
    return found.select("entity", surrogate(F.col("entity"), key).alias("surrogate"))


def clashes(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity: surrogate, entities. None are expected."""
    return entities(docs, key).groupBy("surrogate").agg(F.count("*").alias("entities")).where("entities > 1")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with personal data replaced: doc_id, text, n_entities.

    E-mail and IPv4 addresses, phone numbers with a country or area code, common forms
    of identity and account numbers, other numbers of 9 to 20 digits, and names after a
    title or with a common given name are replaced. All other text stays as it is, null
    too. Raises ValueError if two entities would share
    a surrogate. Repeated rows are replaced alike; other columns are ignored.
    """
    if clash := clashes(docs, key).first():
        raise ValueError(f"{clash.entities} entities share a surrogate; choose another key")
    text, found = F.col("text"), matches(F.col("text"), ENTITY)
    new = F.array_join(F.zip_with(F.split(text, ENTITY, -1), F.transform(found, lambda e: surrogate(e, key)),
                                  lambda gap, own: F.concat(gap, F.coalesce(own, F.lit("")))), "")
    any_ = F.coalesce(text.rlike(ENTITY), F.lit(False))
    return docs.select("doc_id", F.when(any_, new).otherwise(text).alias("text"), F.when(any_, F.size(found)).otherwise(0).cast("long").alias("n_entities"))

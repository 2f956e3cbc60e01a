"""Personal data replaced by surrogates of the same kind, with Spark functions only.

An e-mail address becomes another address, a phone or card number another one with
the same punctuation, a secret another string of the same letters and length, and
a name another name of the same gender and script. People are found by a title or a
common given name before a capitalised word; from then on each part of their name is
replaced wherever the document has it. A name with neither is not found.

Surrogates follow from a secret key and the entity, so an entity has the same
surrogate in every document. Before use they are compared with each other and with
all entities found; any that clash are drawn again, until none is left. A surrogate
is longer than its entity only where so many entities share a format that it has too
few values for them all.
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

#: Session setting with the secret key. Without it every run draws a key of its own.
KEY_SETTING = "spark.quarry.surrogates.key"

#: A format must have this many values for each of its entities.
ROOM = 4
#: Places over which the entities of one format are spread.
FORMAT_PLACES = 64

#: Titles before a name: men's, women's and those of either.
MALE_TITLES = ["Mr", "Mister", "Herr", "Monsieur", "Señor", "господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "госпожа"]
OTHER_TITLES = ["Dr", "Doctor", "Doktor", "Prof", "Professor"]

#: Common given names that are not words of their own.
MALE_NAMES = ["Alexander", "Andreas", "Antonio", "Carlos", "Charles", "Daniel", "David", "Dmitri", "Edward", "François", "George",
              "Hans", "Henry", "Ivan", "James", "John", "José", "Juan", "Klaus", "Luis", "Michael", "Miguel", "Paul", "Peter",
              "Philippe", "Pierre", "Richard", "Robert", "Stefan", "Thomas", "William", "Александр", "Дмитрий", "Иван", "Сергей"]
FEMALE_NAMES = ["Alice", "Ana", "Anna", "Barbara", "Carmen", "Catherine", "Claudia", "Elena", "Elizabeth", "Emma", "Isabelle",
                "Jennifer", "Julia", "Karen", "Laura", "Linda", "Lucía", "María", "Maria", "Marie", "Mary", "Monika", "Natalia",
                "Olga", "Patricia", "Sabine", "Sarah", "Sophie", "Susan", "Ursula", "Анна", "Елена", "Мария", "Ольга"]

#: Syllables of invented names, the endings that mark a gender, and the Cyrillic
#: letters for the Latin ones.
SYLLABLES = ["ba", "be", "da", "do", "ka", "le", "li", "ma", "mi", "na", "ne", "ra", "ri", "sa", "ta", "vi"]
ENDINGS = {"male": "n", "female": "na", "given": "ni", "surname": "rov"}
NAME_SYLLABLES = 4
LATIN, CYRILLIC = "abdeiklmnorstv", "абдеиклмнорств"

#: No expression starts with a search backwards of more than one character, and
#: each fails at the first character of most words, so a text is read about once.
SECRET = r"[A-Za-z0-9+/_-]{12,}"
DATA = "|".join([
    r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
    r"|\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\w)",
    rf"""[TtKkSsPp](?i:oken|ey|ecret|assword)["']? {{0,3}}[=:] {{0,3}}["']?(?=[+/_-]*[A-Za-z0-9]){SECRET}""",
    r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|A[KS]IA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{36,})(?!\w)",
])
WORD = r"\p{Lu}(?:\p{Ll}|['’]\p{Lu}\p{Ll})\p{Ll}{0,30}(?:-?\p{Lu}\p{Ll}{1,30}){0,3}"
#: Groups: a man's title, a woman's title, one or two words after it; or a given name and the word after it.
PERSON = (
    rf"(?<!\p{{L}})(?=[\p{{Lu}}г])(?:(?:({'|'.join(MALE_TITLES)})|({'|'.join(FEMALE_TITLES)})|{'|'.join(OTHER_TITLES)})\.? "
    rf"(?:(?:{'|'.join(OTHER_TITLES)})\.? ){{0,2}}({WORD})(?: ({WORD}))?|({'|'.join(MALE_NAMES + FEMALE_NAMES)}) ({WORD}))(?!\p{{L}})"
)
NAME_WORD = rf"(?<!\p{{L}}){WORD}(?!\p{{L}})"

_ENTITY = "array<struct<kind:string,written:string,known:string>>"


def _entity(kind: Column, written: Column, known: Column) -> Column:
    return F.struct(kind.alias("kind"), written.alias("written"), known.alias("known"))


def people(text: Column) -> Column:
    """The parts of all names that a title or a given name gives away."""
    def parts(match: Column) -> Column:
        male, female, first, second, given, surname = (F.regexp_extract(match, PERSON, i) for i in range(1, 7))
        given = F.when(given != "", given).when(second != "", first)
        surname = F.when(surname != "", surname).when(second != "", second).otherwise(first)
        gender = (F.when((male != "") | given.isin(MALE_NAMES), "male").when((female != "") | given.isin(FEMALE_NAMES), "female")
                  .otherwise("given"))
        return F.array(_entity(gender, given, given), _entity(F.lit("surname"), surname, surname))

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), parts))
    return F.filter(found, lambda e: e["written"].isNotNull())


def entities(text: Column) -> Column:
    """All entities of a text: kind, the text as written, and the form without case,
    punctuation or key word under which it is known."""
    def entity(m: Column) -> Column:
        kind = (F.when(m.contains("@"), "email").when(m.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
                .when(m.rlike(r"^[+(\d][\d ().-]{0,30}$"), "number").otherwise("secret"))
        known = (F.when(kind == "email", F.lower(m)).when(kind == "number", F.regexp_replace(m, r"\D", ""))
                 .when(kind == "secret", F.regexp_extract(m, SECRET + "$", 0)).otherwise(m))
        return _entity(kind, m, known)

    return F.concat(F.transform(F.regexp_extract_all(text, F.lit(DATA), F.lit(0)), entity).cast(_ENTITY), people(text).cast(_ENTITY))


def _draw(h: Column, place: Column, choices: int) -> Column:
    """A number below ``choices`` from two hexadecimal digits of ``h``."""
    at = (place % 32) * 2 + 1
    return F.conv(F.substring(h, at, F.lit(2)), 16, 10).cast("int") % choices


def _letter(h: Column, place: Column, letters: str) -> Column:
    return F.substring(F.lit(letters), _draw(h, place, len(letters)) + 1, F.lit(1))


def value_format(kind: Column, known: Column) -> Column:
    """What a surrogate keeps of an entity: the kind of each character, an address's last label; of a name the script."""
    signs = F.when(known.rlike("^[0-9a-f]+$"), F.translate(known, "abcdef", "xxxxxx")).otherwise(F.regexp_replace(known, "[a-z]", "a"))
    signs = F.regexp_replace(F.regexp_replace(signs, "[0-9]", "0"), "[A-Z]", "A")
    label = F.regexp_extract(known, r"\.[^.]*$", 0)
    return (F.when(kind == "email", F.concat(F.regexp_replace(signs, r"\.[^.]*$", " "), label)).when(kind == "address", "")
            .when(kind.isin("number", "secret"), signs).otherwise(known.rlike(r"^\p{IsCyrillic}").cast("string")))


def _missing_places(kind: Column, form: Column, count: Column) -> Column:
    """By how many digits or syllables surrogates of a format must grow to give each of ``count`` entities room."""
    signs = F.when(kind == "email", F.substring_index(form, " ", 1)).otherwise(form)
    times = lambda letters: F.length(F.regexp_replace(signs, f"[^{letters}]", ""))
    syllable = math.log10(len(SYLLABLES))
    held = (F.when(kind == "address", 4 * math.log10(254))
            .when(kind.isin("email", "number", "secret"), times("0") + times("aA") * math.log10(26) + times("x") * math.log10(6))
            .otherwise(NAME_SYLLABLES * syllable))
    missing = F.log10(count * ROOM) - held
    return F.greatest(F.ceil(F.when(kind.isin(*ENDINGS), missing / syllable).otherwise(missing)), F.lit(0)).cast("int")


def surrogate(kind: Column, known: Column, draw: Column, more: Column, key: str) -> Column:
    """The surrogate of an entity's known form for a draw, longer by ``more`` digits or syllables."""
    h = F.sha2(F.concat_ws("\u0000", F.lit(key), kind, known, draw.cast("string")), 256)
    hexadecimal = known.rlike("^[0-9a-f]+$")

    def like(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _letter(h, i, "0123456789"))
                .when(c.rlike("[a-f]") & hexadecimal, _letter(h, i, "abcdef"))
                .when(c.rlike("[a-z]"), _letter(h, i, "abcdefghijklmnopqrstuvwxyz"))
                .when(c.rlike("[A-Z]"), _letter(h, i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c))

    letters = lambda text: F.array_join(F.transform(F.split(text, ""), like), "")
    digits = F.substring(F.translate(F.sha2(h, 256), "abcdef", "012345"), F.lit(1), more)
    syllable = lambda i: F.element_at(F.array(*map(F.lit, SYLLABLES)), _draw(h, i, len(SYLLABLES)) + 1)
    name = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), more + NAME_SYLLABLES), syllable), ""),
                    F.coalesce(*(F.when(kind == k, F.lit(e)) for k, e in ENDINGS.items())))
    name = F.initcap(F.when(known.rlike(r"^\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC)).otherwise(name))
    return (
        F.when(kind == "email", F.concat(letters(F.regexp_extract(known, r"^(.*)\.", 1)), digits, F.regexp_extract(known, r"\.[^.]*$", 0)))
        .when((kind == "address") & (more > 0), F.concat(F.lit("fd"), F.substring(h, 1, 2), *(
            x for i in range(3, 31, 4) for x in (F.lit(":"), F.substring(h, i, 4)))))
        .when(kind == "address", F.concat_ws(".", *((_draw(h, F.lit(i), 254) + 1).cast("string") for i in range(4))))
        .when(kind.isin("number", "secret"), F.concat(letters(known), digits)).otherwise(name)
    )


def _as_written(kind: Column, written: Column, known: Column, new: Column) -> Column:
    """A number's new digits between the old punctuation, any more after it; a secret after
    its key word; other surrogates as they are."""
    filled = F.aggregate(
        F.split(written, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substring(new, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: F.concat(s["out"], F.substring(new, s["next"], F.length(new))))
    key_word = F.substring(written, F.lit(1), F.length(written) - F.length(known))
    return F.when(kind == "number", filled).when(kind == "secret", F.concat(key_word, new)).otherwise(new)


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """(kind, known, surrogate) for distinct entities (kind, known), without clashes."""
    ensure_checkpoint_dir(found.sparkSession)
    chosen = found.select("kind", "known").distinct().withColumn("form", value_format(F.col("kind"), F.col("known"))).checkpoint()
    full = chosen.groupBy("kind", "form").agg(F.count(F.lit(1)).alias("n")).select(
        "kind", "form", _missing_places(F.col("kind"), F.col("form"), F.col("n")).alias("more")).where("more > 0")
    # Most entities may share one format, so they meet it in several places.
    full = full.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(FORMAT_PLACES - 1))))
    chosen = chosen.withColumn("place", F.pmod(F.hash("known"), F.lit(FORMAT_PLACES))).join(full, ["kind", "form", "place"], "left").select("kind", "known", F.coalesce("more", F.lit(0)).alias("more"), F.lit(0).alias("draw"))
    while True:
        chosen = chosen.select("kind", "known", "more", "draw", surrogate(
            F.col("kind"), F.col("known"), F.col("draw"), F.col("more"), key).alias("surrogate")).checkpoint()
        order = Window.partitionBy("kind", "surrogate").orderBy("draw", "known")
        real = chosen.select("kind", F.col("known").alias("surrogate"), F.lit(True).alias("real"))
        judged = chosen.withColumn("place", F.row_number().over(order)).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        if judged.where(clash).isEmpty():
            return chosen.select("kind", "known", "surrogate")
        chosen = judged.select("kind", "known", "more", (F.col("draw") + clash.cast("int")).alias("draw"))


def _replaced(text: Column, pattern: str, new: Column, between=lambda piece: piece) -> Column:
    """The text with each match of ``pattern`` that ``new`` has an entry for replaced by it,
    and ``between`` applied to what lies between matches."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.coalesce(F.try_element_at(new, m), m))
    pieces = F.transform(F.split(text, pattern, -1), between)
    return F.array_join(F.zip_with(pieces, F.concat(matches, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in the column ``text``; all else stays as it is,
    whatever the other columns are called.

    Null, empty and clean texts do not change, and repeated rows change alike. Only
    texts with an entity are shuffled, and each receives the surrogates of its own
    entities. Keep ``key`` secret: who has it can test guesses of an entity.
    """
    held = F.coalesce(F.col(text).rlike(DATA) | F.col(text).rlike(PERSON), F.lit(False))
    touched = docs.where(held).select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"), F.col(text).alias("body"))
    found = touched.select("digest", F.explode(F.array_distinct(entities(F.col("body")))).alias("e")).select("digest", "e.*").distinct().checkpoint()
    new = distinct_surrogates(found, key)
    # A word that is both a given name and a surname in a text has one surrogate there.
    entries = found.join(new, ["kind", "known"]).groupBy("digest", "written").agg(
        F.min(F.struct("kind", _as_written(*map(F.col, ("kind", "written", "known", "surrogate"))).alias("new"))).alias("e"))
    texts = entries.groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("written", "e.new"))).alias("new"), F.max(F.col("e.kind").isin(*ENDINGS)).alias("named"))
    names = lambda piece: F.when(F.col("named"), _replaced(piece, NAME_WORD, F.col("new"))).otherwise(piece)
    changed = _replaced(F.col("body"), DATA, F.col("new"), names)
    replaced = touched.join(texts, "digest").select(F.col("row").withField(f"`{text}`", changed).alias("row")).select("row.*")
    return docs.where(~held).unionByName(replaced)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of the session; without one, a new key that nobody can know afterwards."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, personal data replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents"), surrogate_key(spark))

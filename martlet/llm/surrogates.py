"""Surrogates for personal data: consistent stand-ins of the same kind and form.

E-mail and IP addresses, phone, card and account numbers and names are replaced by
stand-ins drawn with a secret key.  Names are found after a title or by a common first
name.  One original always gets one stand-in, in
every document and however it is spelt, and two originals never share one.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.rows import read_table, stored

# Each pattern starts where its run of characters starts and gives nothing
# back, so that matching takes linear time on any text.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
# Signed numbers are shorter or start with a zero.
PHONE = (r"(?<![\w+])\+(?=[1-9](?:[ ()-]{0,2}\d){7})\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?"
         r"\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)")
# National numbers: three, three and four digits with separators or a bracket, or
# a trunk zero before at least eight digits.  Dates are shorter.
NATIONAL = (r"(?<![\w.,+/(-])(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
            r"|(?=\(?0[1-9](?:[ )/.-]{0,2}\d){7})(?:\(0\d{1,4}\)[ /-]?\d{2,8}(?:[ -]\d{2,8}){0,3}"
            r"|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{2,8}(?:[ -]\d{2,8}){0,3}|0\d{9,10}))"
            r"(?![\w-]|[.,]\d)")
# Country codes and trunk zeros, which stand-ins keep.
PREFIX = (r"^0|^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
CARD = r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"
# All eight groups, or fewer around a double colon; times and code hold neither.
IPV6 = (r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?=[A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}"
        r"(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}(?![\w:])")
IBAN = (r"(?<![\w-])(?=[A-Z]{2}\d\d(?:[A-Z ]{0,6}\d){8})[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}"
        r"(?: ?\d{1,3})?(?![\w-])")

# Titles tell the gender, or else the first name does.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа")
OTHER_TITLES = ("Dr", "Prof", "Professor", "Doctor")
PARTICLES = ("von", "van", "der", "den", "zu", "de", "del", "della", "di", "da", "dos", "la", "le")
# Common first names that are no ordinary words; they show a name without a title.
MEN = ("Ahmed", "Andrew", "Anthony", "Antonio", "Brian", "Carlos", "Charles", "Christopher", "Daniel",
       "David", "Edward", "Erik", "Felix", "George", "Giovanni", "Hans", "James", "Jean", "John",
       "Jonas", "Joseph", "José", "João", "Jürgen", "Kevin", "Klaus", "Luis", "Matthew", "Michael",
       "Mohammed", "Paul", "Pedro", "Peter", "Pierre", "Richard", "Robert", "Stefan", "Steven",
       "Thomas", "Walter", "William", "Александр", "Дмитрий", "Иван", "Михаил", "Сергей")
WOMEN = ("Alice", "Ana", "Anna", "Barbara", "Carmen", "Elena", "Elizabeth", "Emily", "Emma", "Fatima",
         "Helen", "Jennifer", "Jessica", "Julia", "Karen", "Katrin", "Laura", "Linda", "Lisa", "Lucia",
         "Margaret", "Maria", "Marie", "Mary", "Monika", "Nancy", "Olga", "Patricia", "Sandra",
         "Sarah", "Sofia", "Sophie", "Susan", "Ursula", "Анна", "Елена", "Мария", "Наталья", "Ольга")


def any_case(words: tuple[str, ...]) -> str:
    """A pattern of the words as they are and in capitals."""
    return "(?:" + "|".join(dict.fromkeys(words + tuple(word.upper() for word in words))) + ")"


TITLE = any_case(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
LINK = f"(?:{any_case(PARTICLES)} )" + "{0,2}"
# An initial or a capitalised word, without the 's of a genitive.
WORD = (r"(?:\p{Lu}\.|\p{Lu}(?:\p{L}++|(?=['’]\p{Lu}))(?:['’-](?![sS](?!\p{L}))\p{L}++)*+)")
NAME = (rf"(?<![\p{{L}}-])(?=\p{{Lu}})(?:{TITLE}\.? (?:{TITLE}\.? )?{LINK}{WORD}(?: {LINK}{WORD}){{0,2}}"
        rf"|{any_case(MEN + WOMEN)}(?: {LINK}{WORD}){{1,2}})")
ENTITY = "|".join((EMAIL, IPV6, IPV4, PHONE, IBAN, CARD, NATIONAL, NAME))

#: Stand-ins of a number that have its length; later ones grow by a digit each.
SAME_LENGTH_ATTEMPTS = 4

# First names by gender and script.
MALE_LATIN = ("Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Jonas", "Leon", "Marc",
              "Oscar", "Paul", "Simon", "Thomas", "Victor", "Walter")
FEMALE_LATIN = ("Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helen", "Julia", "Laura",
                "Maria", "Nora", "Paula", "Rosa", "Sofia", "Teresa", "Vera")
MALE_CYRILLIC = ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев",
                 "Максим", "Никита", "Олег", "Павел", "Роман", "Степан", "Юрий")
FEMALE_CYRILLIC = ("Алина", "Белла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина",
                   "Ксения", "Лариса", "Марина", "Нина", "Ольга", "Полина", "Юлия")
# Family names are made of a beginning and an ending.
LATIN_BEGINNINGS = ("Alder", "Berg", "Brand", "Eller", "Falken", "Green", "Hart", "Holm", "Kings",
                    "Linden", "Marsh", "North", "Rosen", "Stein", "West", "Winter")
LATIN_ENDINGS = ("bach", "berg", "by", "dale", "feld", "ford", "hall", "hoff", "ley", "man", "more",
                 "stad", "stone", "ton", "well", "wood")
CYRILLIC_BEGINNINGS = ("Бел", "Вер", "Гор", "Дан", "Жел", "Зор", "Кар", "Лен", "Мар", "Нов", "Пав",
                       "Ром", "Сол", "Тар", "Фед", "Хар")
CYRILLIC_ENDINGS = ("авенко", "аченко", "баченко", "диенко", "енко", "есенко", "иенко", "иленко",
                    "именко", "иченко", "овенко", "оленко", "оненко", "ченко", "шенко", "юченко")


def pick(values: tuple[str, ...], digest: Column, at: int) -> Column:
    """One of 16 values, by the hexadecimal digit of ``digest`` at ``at``."""
    digit = F.conv(F.substring(digest, at, 1), 16, 10).cast("int")
    return F.array(*map(F.lit, values))[digit]


def same_form(original: Column, digest: Column) -> Column:
    """Each digit and letter replaced by one of its kind; all else stays.

    The i-th character takes the i-th pair of ``digest``'s digits, used again
    from the start for longer originals.
    """
    def replaced(char: Column, at: Column) -> Column:
        pair = F.conv(F.substr(digest, F.pmod(at * 2, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(char.rlike("[0-9]"), (pair % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.char(pair % 26 + 65))
                .when(char.rlike(r"\p{L}"), F.char(pair % 26 + 97)).otherwise(char))

    return F.array_join(F.transform(F.split(original, ""), replaced), "")


def with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its Luhn sum right, as in real ones."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))
    doubled = F.transform(F.split(digits, ""), lambda digit, at: F.when(
        at % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                  digit.cast("int") + 1)).otherwise(digit.cast("int")))
    rest = F.aggregate(F.slice(doubled, 2, 64), F.lit(0), lambda total, x: total + x)
    return F.concat(F.regexp_replace(number, "[0-9]$", ""), F.pmod(-rest, F.lit(10)).cast("string"))


def with_check_number(account: Column) -> Column:
    """An international account number with the check digits that belong to it."""
    def add(total: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (total * F.when(value < 10, 10).otherwise(100) + value) % 97

    country, rest = F.substring(account, 1, 2), F.substring(account, 5, 64)
    left = F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), add)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), rest)


def is_ipv4(original: Column) -> Column:
    return original.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")


def is_account(original: Column) -> Column:
    return original.rlike("^[A-Z]{2}[0-9]{2}")


def is_kept(word: Column) -> Column:
    """Whether a word of a name stays: titles and particles."""
    return word.rlike(rf"^(?:{TITLE}\.?|{any_case(PARTICLES)})$")


def parts_of(original: Column) -> Column:
    """The (kind, scope, value) that an entity's stand-in is drawn from, in order.

    All spellings of an entity have the same parts: addresses and names in lower
    case, numbers without separators.  A name's family name is a part of its own;
    first names are told apart within their family.
    """
    def part(kind: Column, value: Column, scope: Column) -> Column:
        return F.struct(kind.alias("kind"), scope.alias("scope"), value.alias("value"))

    def single(kind: str | Column, value: Column) -> Column:
        return F.array(part(F.lit(kind), value, F.lit("")))

    title = F.regexp_replace(F.substring_index(original, " ", 1), r"\.$", "")
    words = F.transform(F.filter(F.split(original, " "), lambda word: ~is_kept(word)), F.lower)
    gender = (F.when(title.rlike(f"^{any_case(FEMALE_TITLES)}$"), "woman")
              .when(title.rlike(f"^{any_case(MALE_TITLES)}$"), "man")
              .when(words[0].isin([name.lower() for name in WOMEN]), "woman").otherwise("man"))
    family = F.element_at(words, -1)
    first = F.slice(words, F.lit(1), F.size(words) - 1)
    digits = F.regexp_replace(original, "[^0-9]", "")
    return (F.when(original.contains("@"), single("email", F.lower(original)))
            .when(original.contains(":"), single("address6", F.lower(original)))
            .when(is_ipv4(original), single("address", original))
            .when(is_account(original), single("account", F.replace(original, F.lit(" "), F.lit(""))))
            .when(original.startswith("+"), single("phone", F.concat(F.lit("+"), digits)))
            .when(original.rlike("^[(0-9]"),
                  single(F.when(F.length(digits) < 13, "phone").otherwise("card"), digits))
            # A lone name after a title is a family name.
            .otherwise(F.concat(F.transform(first, lambda word: part(gender, word, family)),
                                single("family", family))))


def stand_in(attempt: Column, key: str) -> Column:
    """The ``attempt``-th stand-in of a part (kind, scope, value), of its kind and script.

    Names get longer with each attempt and numbers after a few, so that a free one
    is found even where the corpus holds most numbers of a form.
    """
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), "kind", "scope", "value"), 256)
    cyrillic = value.rlike(r"\p{IsCyrillic}")

    def first(latin: tuple[str, ...], other: tuple[str, ...]) -> Column:
        return F.concat_ws("-", *(F.when(attempt >= at, F.when(cyrillic, pick(other, digest, at + 1))
                                         .otherwise(pick(latin, digest, at + 1))) for at in range(6)))

    # Two names joined by a hyphen, then three and more.
    family = F.concat_ws("-", *(F.when(attempt >= at - 1, F.when(
        cyrillic, F.concat(pick(CYRILLIC_BEGINNINGS, digest, 2 * at + 1),
                           pick(CYRILLIC_ENDINGS, digest, 2 * at + 2))).otherwise(
        F.concat(pick(LATIN_BEGINNINGS, digest, 2 * at + 1), pick(LATIN_ENDINGS, digest, 2 * at + 2))))
        for at in range(6)))
    octets = F.concat_ws(".", *((F.conv(F.substring(digest, at, 2), 16, 10).cast("int") % 223 + 1)
                                .cast("string") for at in (1, 3, 5, 7)))
    groups = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, at, 4) for at in range(1, 25, 4)))
    email = F.concat(same_form(F.substring_index(value, "@", 1), digest), F.lit("@"),
                     F.substring(digest, 50, 8), F.lit(".example.net"))
    prefix = F.regexp_extract(value, PREFIX, 0)
    rest = F.regexp_replace(value, PREFIX, "")
    longer = F.length(rest) + F.greatest(attempt - SAME_LENGTH_ATTEMPTS + 1, F.lit(0))
    number = same_form(F.rpad(rest, longer, "0"), digest)
    return (F.when(kind == "email", email).when(kind == "address", octets)
            .when(kind == "address6", groups)
            .when(kind == "account", with_check_number(F.concat(
                F.substring(value, 1, 4), same_form(F.substring(value, 5, 64), digest))))
            .when(kind == "phone", F.concat(prefix, number))
            .when(kind == "card", with_check_digit(F.concat(prefix, number)))
            .when(kind == "woman", F.lower(first(FEMALE_LATIN, FEMALE_CYRILLIC)))
            .when(kind == "man", F.lower(first(MALE_LATIN, MALE_CYRILLIC))).otherwise(F.lower(family)))


def spelt_like(original: Column, new: Column) -> Column:
    """The stand-ins ``new`` of an entity's parts, in the form that it has in the text."""
    one = new[0]
    digits = F.regexp_replace(one, "[^0-9]", "")

    def count(text: Column) -> Column:
        return F.length(F.regexp_replace(text, "[^0-9]", ""))

    def in_case(char: Column, at: Column) -> Column:
        letter = F.substr(one, at + 1, F.lit(1))
        return F.when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(letter)

    def digit(char: Column, at: Column) -> Column:
        return F.when(char.rlike("[0-9]"), F.substr(
            digits, count(F.substr(original, F.lit(1), at + 1)), F.lit(1))).otherwise(char)

    email = F.concat(F.array_join(F.transform(F.split(F.substring_index(original, "@", 1), ""), in_case), ""),
                     F.lit("@"), F.substring_index(one, "@", -1))
    number = F.concat(F.array_join(F.transform(F.split(original, ""), digit), ""),
                      F.substr(digits, count(original) + 1))
    words = F.split(original, " ")

    def named(word: Column, at: Column) -> Column:
        before = F.size(F.filter(F.slice(words, F.lit(1), at), lambda other: ~is_kept(other)))
        capitalised = F.array_join(F.transform(F.split(new[before], "-"), F.initcap), "-")
        return (F.when(is_kept(word), word).when(word.rlike(r"^\p{Lu}{2,}"), F.upper(new[before]))
                .otherwise(capitalised))

    account = F.when(original.contains(" "), F.regexp_replace(one, "(.{4})(?=.)", "$1 ")).otherwise(one)
    return (F.when(original.contains("@"), email)
            .when(original.contains(":") | is_ipv4(original), one)
            .when(is_account(original), account)
            .when(original.rlike("^[+(0-9]"), number)
            .otherwise(F.array_join(F.transform(words, named), " ")))


def draw_stand_ins(parts: DataFrame, key: str) -> DataFrame:
    """Each distinct (kind, scope, value) with its ``surrogate``, distinct in its scope.

    If several parts draw one stand-in, or one draws another's value, all but
    the first by order draw again.  Such groups are small: they arise by chance.
    """
    part = ["kind", "scope", "value"]
    drawn = stored(parts.select(*part).distinct().withColumn("attempt", F.lit(0))
                   .withColumn("surrogate", stand_in(F.col("attempt"), key)), "surrogates")
    while True:
        same = Window.partitionBy("scope", "surrogate").orderBy("attempt", "kind", "value")
        taken = drawn.select("scope", F.col("value").alias("surrogate"), F.lit(True).alias("taken")).distinct()
        checked = (drawn.withColumn("place", F.row_number().over(same))
                   .join(taken, ["scope", "surrogate"], "left")
                   .withColumn("again", (F.col("place") > 1) | F.col("taken").isNotNull()))
        again = stored(checked.where("again").select(*part, (F.col("attempt") + 1).alias("attempt")),
                       "clashes")
        if not again.limit(1).count():
            return drawn.select(*part, "surrogate")
        redrawn = again.withColumn("surrogate", stand_in(F.col("attempt"), key))
        drawn = stored(drawn.join(again, part, "left_anti").unionByName(redrawn), "surrogates")


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(original, surrogate) for each distinct ``original``."""
    parts = (entities.select("original").distinct()
             .select("original", F.posexplode(parts_of(F.col("original"))).alias("at", "part"))
             .select("original", "at", "part.*"))
    new = F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"]
    return (parts.join(draw_stand_ins(parts, key), ["kind", "scope", "value"])
            .groupBy("original").agg(new.alias("new"))
            .select("original", spelt_like(F.col("original"), F.col("new")).alias("surrogate")))


def may_hold_some(text: Column) -> Column:
    """A cheap test that every text with an entity passes."""
    return text.contains("@") | text.rlike("[0-9]") | text.rlike(NAME)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with ``text`` free of the personal data that the patterns find.

    All rows and other columns stay; null and empty texts stay as they are.
    Only documents that hold entities are shuffled, by a digest of their text.
    """
    # Each row travels as one value, so that no name of its columns can clash.
    marked = documents.select(
        F.struct(*documents.columns).alias("row"), F.col("text").alias("body"),
        F.when(may_hold_some(F.col("text")), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
        .alias("found"))
    has_some = F.coalesce(F.size("found") > 0, F.lit(False))
    affected = stored(marked.where(has_some).withColumn("text_id", F.sha2("body", 256)), "personal")
    pairs = affected.select("text_id", F.explode("found").alias("original")).distinct()
    surrogates = draw_surrogates(pairs, key)
    by_text = stored(pairs.join(surrogates, "original").groupBy("text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("original", "surrogate"))).alias("new")),
        "text-surrogates")
    # The text between entities and the stand-ins take turns.
    stand_ins = F.transform("found", lambda original: F.col("new")[original])
    text = F.array_join(F.zip_with(F.split("body", ENTITY, -1), stand_ins, lambda before, new:
                                   F.concat(before, F.coalesce(new, F.lit("")))), "")
    replaced = affected.join(by_text, "text_id").select(F.col("row").withField("text", text).alias("row"))
    return marked.where(~has_some).select("row").unionByName(replaced).select("row.*")


def surrogate_texts_from(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return (replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"),
                                  key="documents"))

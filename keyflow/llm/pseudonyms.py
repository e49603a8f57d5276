"""Keyed pseudonyms for personal data that keep its format and its links between documents.

Numbers and dates are permuted within their own format by Feistel rounds: the value is cut
in two parts, and each in turn is shifted by a keyed hash of the other. The same key maps
equal values to equal pseudonyms and different ones to different pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import free_name, read_table

ROUNDS = 6
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = "|".join((
    r"(?:\+\d{1,3}[ .-]?|(?<!\d))\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"\+\d{1,3}(?:[ .-]\d{2,4}){2,4}(?!\d|\.\d)",
    r"\+(?:\d{8,15}|\d{1,3}[ -](?:\d{1,5}[ -])?\d{6,12})(?!\d|\.\d)",
    r"(?<!\d)(?<!\d[.-])(?:\d{1,3}[.-])?\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?!\d|[.-]\d)",
    # Without a mark, only area and exchange codes from 2 on tell a telephone number from other numbers.
    r"(?<!\w)(?<!\d[.-])1?(?:[2-9]\d\d[2-9]\d{6}|[2-9]\d\d [2-9]\d\d \d{4})(?!\w|[.-]\d)",
))
PATTERN = "|".join((EMAIL, ADDRESS, CARD, DATE, SOCIAL, PHONE))

#: Dates from 1900-01-01 on, as a grid of this many rows and columns: to the end of 2099.
FIRST_DAY, GRID = "1900-01-01", (229, 319)
#: Three in five dates have a day after the 12th, so a walk to the next one practically never takes this many steps.
LONGEST_WALK = 64


def characters_of(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def _hash(key: str, i: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), value), 256)


def _shifted(characters: Column, digest: Column) -> Column:
    """Each digit and letter moved within its kind by the digest; other characters stay."""

    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (i * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
        within = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
        return (F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26))
                .when(c.between("A", "Z"), within(65, 26)).otherwise(c))

    return F.transform(characters, move)


def permuted(value: Column, key: str) -> Column:
    """``value`` with its digits and letters permuted, each staying a digit or a letter of its case."""
    characters = characters_of(value)
    half = F.floor(F.size(characters) / 2).cast("int")
    start = F.struct(F.slice(characters, F.lit(1), half).alias("a"), F.slice(characters, half + 1, F.size(characters)).alias("b"))
    joined = lambda part: F.array_join(part, "")
    done = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda acc, i: F.when(i % 2 == 1, F.struct(_shifted(acc["a"], _hash(key, i, joined(acc["b"]))).alias("a"), acc["b"].alias("b")))
        .otherwise(F.struct(acc["a"].alias("a"), _shifted(acc["b"], _hash(key, i, joined(acc["a"]))).alias("b"))),
        lambda acc: F.concat(joined(acc["a"]), joined(acc["b"])))
    return done


def luhn_sum(digits: Column) -> Column:
    """The checksum of payment card numbers; valid ones end in a multiple of ten."""
    places = F.transform(characters_of(F.reverse(digits)), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """Another valid card number with the same separators, or the text as it is if not valid."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = permuted(digits.substr(F.lit(1), F.length(digits) - 1), key)
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    plain = F.concat(body, check.cast("string"))
    mark = F.substring(value, 5, 1)
    grouped = lambda *parts: F.concat(*(x for at, size in parts for x in (F.substring(plain, at, size), mark)))
    four, six = grouped((1, 4), (5, 4), (9, 4)), grouped((1, 4), (5, 6))
    return (
        F.when(luhn_sum(digits) % 10 != 0, value).when(~mark.isin(" ", "-"), plain)
        .when(F.substring(value, 10, 1).isin(" ", "-"), F.concat(four, F.substring(plain, 13, 4)))
        .otherwise(F.concat(six, F.substring(plain, 11, 5)))
    )


def _date(value: Column, key: str) -> Column:
    """Another date between 1900 and 2099 in the same form, or the text as it is if not valid.

    Dates with slashes are read day first, and month first where only that is possible. The
    latter become dates of the same kind, so no two dates share a pseudonym.
    """
    rows, columns = GRID
    mark, first, second = F.substring(value, 3, 1), F.substring(value, 1, 2), F.substring(value, 4, 2)
    month_first = (mark == "/") & (second > "12")
    iso = (F.when(month_first, F.concat_ws("-", F.substring(value, 7, 4), first, second))
           .when(mark.isin(".", "/"), F.concat_ws("-", F.substring(value, 7, 4), second, first)).otherwise(value))
    number = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date"))
    by = lambda i, part: F.conv(F.substring(_hash(key, i, part.cast("string")), 1, 8), 16, 10).cast("bigint")
    day = lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n)

    def moved(n: Column) -> Column:
        start = F.struct(F.floor(n / columns).cast("bigint").alias("a"), (n % columns).cast("bigint").alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), start,
            lambda acc, i: F.when(i % 2 == 1, F.struct(((acc["a"] + by(i, acc["b"])) % rows).alias("a"), acc["b"].alias("b")))
            .otherwise(F.struct(acc["a"].alias("a"), ((acc["b"] + by(i, acc["a"])) % columns).alias("b"))),
            lambda acc: (acc["a"] * columns + acc["b"]).cast("int"))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), moved(number), lambda n, _: F.when(F.dayofmonth(day(n)) > 12, n).otherwise(moved(n)))
    other = (F.when(month_first, F.date_format(day(walked), "MM/dd/yyyy")).when(mark == ".", F.date_format(day(moved(number)), "dd.MM.yyyy"))
             .when(mark == "/", F.date_format(day(moved(number)), "dd/MM/yyyy")).otherwise(F.date_format(day(moved(number)), "yyyy-MM-dd")))
    return F.when(number.between(0, rows * columns - 1), other).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """Another network address, or the text as it is if a part exceeds 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    text = lambda acc, i, j: F.concat_ws(".", acc[i].cast("string"), acc[j].cast("string"))
    byte = lambda digest, at: F.conv(F.substring(digest, at, 2), 16, 10).cast("int")

    def turn(acc: Column, i: Column) -> Column:
        a, b = _hash(key, i, text(acc, 2, 3)), _hash(key, i, text(acc, 0, 1))
        return F.when(i % 2 == 1, F.array((acc[0] + byte(a, 1)) % 256, (acc[1] + byte(a, 3)) % 256, acc[2], acc[3])).otherwise(
            F.array(acc[0], acc[1], (acc[2] + byte(b, 1)) % 256, (acc[3] + byte(b, 3)) % 256))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), parts, turn, lambda acc: F.array_join(acc.cast("array<string>"), "."))
    return F.when(F.exists(parts, lambda p: p > 255), value).otherwise(moved)


def _phone(value: Column, key: str) -> Column:
    """Another number in the same notation. The digits after a North American country code are
    replaced as if it weren't there, so that all notations of a number stay linked.
    """
    digits = F.regexp_replace(value, r"\D", "")
    coded = (F.length(digits) == 11) & digits.startswith("1")
    country = F.when(coded, "1").otherwise("")
    new = F.concat(country, permuted(F.substring(digits, F.length(country) + 1, F.length(digits)), key))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(characters_of(value), start, lambda acc, c: F.when(
        c.between("0", "9"), F.struct(F.concat(acc["text"], F.substring(new, acc["next"], F.lit(1))).alias("text"), (acc["next"] + 1).alias("next")),
    ).otherwise(F.struct(F.concat(acc["text"], c).alias("text"), acc["next"].alias("next"))), lambda acc: acc["text"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`PATTERN`; invalid numbers and dates stay."""
    name = F.substring_index(value, "@", 1)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(permuted(name, key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(DATE), _date(value, key)).when(whole(CARD), _card(value, key))
        .when(whole(ADDRESS), _address(value, key)).when(whole(SOCIAL), permuted(value, key)).otherwise(_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", changed: str = "n_changed") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and the number of changed values.

    Covers e-mail addresses (the part before the @), network addresses, payment cards with a
    valid check digit, valid dates from 1900 to 2099 with two-digit days and months, social
    security numbers, and telephone numbers: international ones after a +, and North American
    ones with brackets, dashes, dots, spaces or no mark.
    Keep ``key`` secret and the same for all documents that should stay linked.

    Null texts stay null with 0 changes. Rows are handled one by one: repeated rows and null
    ids stay. An empty table gives an empty result. A column named like ``changed`` is replaced.
    """
    content, pattern = F.col(text), F.lit(PATTERN)
    own = free_name(docs, "_made")
    found = F.regexp_extract_all(content, pattern, F.lit(0))
    made = F.transform(found, lambda v: pseudonym(v, key))
    pieces = F.zip_with(F.split(content, PATTERN, -1), F.col(own), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    differ = F.size(F.filter(F.zip_with(found, F.col(own), lambda a, b: a != b), lambda x: x))
    likely = content.rlike("[0-9@]")
    return (
        docs.withColumn(own, F.when(likely, made))
        .withColumn(changed, F.when(F.size(own) > 0, differ).otherwise(0).cast("bigint"))
        .withColumn(text, F.when(F.size(own) > 0, F.array_join(pieces, "")).otherwise(content)).drop(own)
    )


def pseudonyms_query(spark: SparkSession, base: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(read_table(spark, base, "documents").select("doc_id", "text"), key)

"""Personal data replaced by pseudonyms of the same format.

Card numbers, social security numbers, phone numbers, IPv4 addresses, dates, e-mail addresses and
hexadecimal secrets are found by pattern and validated: a number that only looks like a card or a date
stays as it is. Each value then goes through a Feistel network keyed with a secret, which permutes the
valid values of its format: a card becomes another valid card, a date another date. Equal values get
equal pseudonyms wherever they occur, different values different ones, and whoever has the key can
reverse them.

Everything is a column expression, so the work is one narrow projection without a shuffle.

Defined results: a null text stays null; texts without personal data don't change; every row is
treated alone, so repeated rows stay equal; other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

CARD = r"(?<![0-9.+-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9-])"
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"(?<![0-9])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DATE = r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])"
# The domain is one class of characters, as a repeated group takes stack for each of its labels.
E_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
#: Without a country code: an area in brackets, or digits grouped as is usual in North America, France or Spain.
#: More groups of digits before or after make it a row of numbers.
NATIONAL_PHONE = (
    r"(?:(?<![0-9A-Za-z+])\((?:[0-9]{2,3}|0[0-9]{3,4})\)[ .-]?(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2,3}(?:[ .-][0-9]{2}){2,3})"
    r"|(?<![0-9A-Za-z+(/.-])(?<![0-9] )(?:[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}|0[0-9](?:[ .-]?[0-9]{2}){4}"
    r"|[6-9][0-9]{2}(?:[ -][0-9]{3}){2}|[6-9][0-9]{2}(?:[ -][0-9]{2}){3}))(?![0-9A-Za-z]|[ ./-][0-9])"
)
ANY = "|".join([E_MAIL, PHONE, DATE, SOCIAL_SECURITY, ADDRESS, SECRET, CARD, NATIONAL_PHONE])

#: Dates are permuted within blocks of this many days squared, counted from 1900-01-01: about 200 years.
DATE_SIDE = 270
#: The first and last day of the years 1 to 9999, counted so, and the same for `_day_first`'s numbers.
DAYS, DAY_FIRST_NUMBERS = (-693595, 2958463), (-420139, 1792063)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all arguments."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _number(digest: Column, at: int = 1) -> Column:
    return F.conv(F.substring(digest, at, 13), 16, 10).cast("long")


def _permute_pair(key: str, kind: str, left: Column, right: Column, sizes: tuple[int, int]) -> Column:
    """A permutation of the pairs with left < sizes[0] and right < sizes[1], as a struct (left, right)."""

    def turn(pair: Column, i: Column) -> Column:
        changed = (pair["left"] + _number(_digest(key, kind, i, pair["right"]))) % sizes[0]
        return _bind(
            changed,
            lambda new: F.struct(
                new.alias("left"), ((pair["right"] + _number(_digest(key, kind, -i, new))) % sizes[1]).alias("right")
            ),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def _shifted(text: Column, digest: Column, letters: int) -> Column:
    """Each digit and each of the alphabet's first `letters` letters moved on by its own two digits of the digest."""

    def move(character: Column, i: Column) -> Column:
        step = F.conv(F.substring(digest, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(character)
        base = F.when(code.between(48, 57), 48).when(code.between(65, 64 + letters), 65).when(code.between(97, 96 + letters), 97)
        size = F.when(code < 58, 10).otherwise(letters)
        return F.when(base.isNull(), character).otherwise(F.char(base + (code - base + step) % size))

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def _permute_characters(key: str, kind: str, text: Column, letters: int = 26) -> Column:
    """A permutation of the texts that have digits, capitals, small letters and the rest in the same places."""
    middle = (F.length(text) / 2).cast("int")
    halves = F.struct(
        F.substring(text, F.lit(1), middle).alias("left"), F.substring(text, middle + 1, F.length(text)).alias("right")
    )
    done = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        lambda h, i: F.struct(h["right"].alias("left"), _shifted(h["left"], _digest(key, kind, i, h["right"]), letters).alias("right")),
    )
    return _bind(done, lambda h: F.concat(h["left"], h["right"]))


def _in_format(text: Column, digits: Column) -> Column:
    """`text` with its digits replaced, one by one, by those of `digits`."""
    written = F.aggregate(
        F.split(text, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
    )
    return written["text"]


def _permute_digits(key: str, kind: str, text: Column) -> Column:
    """A permutation of the digits alone, so that a number has one pseudonym however it is grouped."""
    hidden = _permute_characters(key, kind, F.regexp_replace(text, "[^0-9]", ""))
    return _bind(hidden, lambda digits: _in_format(text, digits))


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string that lacks its check digit."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + (d.cast("int") >= 5).cast("int")),
        ),
        F.lit(0),
        lambda total, d: total + F.coalesce(d, F.lit(0)),
    )


def _card(key: str, text: Column) -> Column:
    digits = F.translate(text, " -", "")
    check = lambda body: ((10 - _luhn_sum(body) % 10) % 10).cast("string")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    hidden = _permute_digits(key, "card", F.substring(text, F.lit(1), F.length(text) - 1))
    return F.when(
        check(body) == F.right(digits, F.lit(1)), _bind(hidden, lambda t: F.concat(t, check(F.translate(t, " -", ""))))
    ).otherwise(text)


def _social_security(key: str, text: Column) -> Column:
    area, group, serial = (F.split_part(text, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    # Valid areas are 001-899 without 666, groups 01-99, serials 0001-9999.
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = _permute_pair(
        key, "social security", area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, (898, 99 * 9999)
    )
    new = _bind(
        pair,
        lambda p: F.format_string(
            "%03d-%02d-%04d",
            p["left"] + 1 + (p["left"] >= 665).cast("int"),
            F.floor(p["right"] / 9999) + 1,
            p["right"] % 9999 + 1,
        ),
    )
    return F.when(valid, new).otherwise(text)


def _address(key: str, text: Column) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    pair = _bind(parts, lambda p: _permute_pair(key, "address", p[0] * 256 + p[1], p[2] * 256 + p[3], (65536, 65536)))
    new = _bind(
        pair,
        lambda p: F.concat_ws(
            ".", *(x for side in ("left", "right") for x in (F.floor(p[side] / 256).cast("string"), (p[side] % 256).cast("string")))
        ),
    )
    return F.when(F.forall(parts, lambda p: p < 256), new).otherwise(text)


def _permute_day(key: str, kind: str, number: Column, valid: tuple[int, int]) -> Column:
    """A permutation of the valid numbers within blocks of DATE_SIDE squared.

    The first and last block reach beyond what is valid, so there a number is permuted until it is
    valid again. As each time at least half of the block is, 64 times are enough.
    """

    def once(number: Column) -> Column:
        block, within = F.floor(number / DATE_SIDE**2), F.pmod(number, F.lit(DATE_SIDE**2))
        pair = _permute_pair(key, kind, F.floor(within / DATE_SIDE), within % DATE_SIDE, (DATE_SIDE, DATE_SIDE))
        return _bind(pair, lambda p: (block * DATE_SIDE**2 + p["left"] * DATE_SIDE + p["right"]).cast("int"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(64)), once(number), lambda n, _: F.when(n.between(*valid), n).otherwise(_bind(n, once))
    )


def _day_first(key: str, text: Column) -> Column:
    """A permutation of the dates dd/MM/yyyy whose day is over 12, as only these can't be read month first."""
    start = F.lit("1900-01-01").cast("date")
    date = F.to_date(F.try_to_timestamp(text, F.lit("dd/MM/yyyy")))
    # These dates are numbered in a row; a month's first is as many days after 1900-01-01, less 12 for each month before.
    number = F.datediff(date, start) - 12 * ((F.year(date) - 1900) * 12 + F.month(date))
    first = lambda month: F.datediff(F.add_months(start, month), start) - 12 * month
    moved = _permute_day(key, "day first", number, DAY_FIRST_NUMBERS)

    def written(n: Column) -> Column:
        # 4,800 months have 146,097 days. The month found so is at most one off.
        near = F.floor(n / (146097 / 4800 - 12)).cast("int")
        month = near - 1 + (first(near) <= n).cast("int") + (first(near + 1) <= n).cast("int")
        return _bind(month, lambda m: F.date_format(F.date_add(F.add_months(start, m), (n - first(m) + 12).cast("int")), "dd/MM/yyyy"))

    return F.when(F.day(date) > 12, _bind(moved, written))


def _date(key: str, text: Column) -> Column:
    def same_format(form: str) -> Column:
        start = F.lit("1900-01-01").cast("date")
        day = F.datediff(F.to_date(F.try_to_timestamp(text, F.lit(form))), start)
        return F.date_format(F.date_add(start, _permute_day(key, "date", day, DAYS)), form)

    new = (
        F.when(text.contains("-"), same_format("yyyy-MM-dd"))
        .when(text.contains("."), same_format("dd.MM.yyyy"))
        .otherwise(F.coalesce(same_format("MM/dd/yyyy"), _day_first(key, text)))
    )
    return F.coalesce(new, text)


def pseudonym(key: str, text: Column) -> Column:
    """What stands in for a value that one of the patterns has found."""
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(text, r"^\+(?:1(?=[ .(-])|[0-9]{1,3}(?=[ .(-])|[0-9])", 0)
    area = F.regexp_extract(text, r"^\(?[0-9]", 0)
    name = F.split_part(text, F.lit("@"), F.lit(1))
    after = lambda start: F.substring(text, F.length(start) + 1, F.length(text))
    return (
        F.when(text.contains("@"), F.concat(_permute_characters(key, "e-mail", name), after(name)))
        .when(text.startswith("+"), F.concat(country, _permute_digits(key, "phone", after(country))))
        .when(whole(DATE), _date(key, text))
        .when(whole(SOCIAL_SECURITY), _social_security(key, text))
        .when(whole(ADDRESS), _address(key, text))
        .when(whole(CARD), _card(key, text))
        # The first digit stays, as some groupings are known by it.
        .when(whole(NATIONAL_PHONE), F.concat(area, _permute_digits(key, "phone", after(area))))
        .otherwise(_permute_characters(key, "secret", text, letters=6))
    )


def with_pseudonyms(key: str, text: Column) -> Column:
    """The whole text with every value replaced, as a struct (text, n_replaced)."""
    pieces = F.struct(F.split(text, ANY, -1).alias("between"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    changed = _bind(
        pieces,
        lambda p: _bind(
            F.transform(p["found"], lambda value: pseudonym(key, value)),
            lambda new: F.struct(
                F.concat(
                    p["between"][0],
                    F.array_join(F.transform(new, lambda value, i: F.concat(value, F.get(p["between"], i + 1))), ""),
                ).alias("text"),
                F.size(F.filter(new, lambda value, i: value != F.get(p["found"], i))).cast("long").alias("n_replaced"),
            ),
        ),
    )
    untouched = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    return F.when(text.rlike("[0-9@]"), changed).otherwise(untouched)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows with personal data in the text column replaced."""
    return docs.withColumn(text_col, with_pseudonyms(key, F.col(f"`{text_col}`"))["text"])


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key, or a public one if it has none."""
    return spark.conf.get("gustlake.pseudonyms.key", "public")

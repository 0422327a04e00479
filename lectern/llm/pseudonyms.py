"""Pseudonyms for personal numbers and dates that keep their format.

A payment card number, phone number, social security number, IP address or date is a
number below a limit N = A x B. A Feistel network permutes these numbers: it splits one
into a part below A and a part below B and adds a keyed hash of each part to the other
in turn. So every value has one pseudonym, of the same format and as valid as itself;
equal values get equal pseudonyms in all documents, however they are punctuated, and
different values get different ones. Only a key's holder can tell which belongs to
which. E-mail addresses have no such limit; a keyed hash takes the place of the name
and the domain.

What only looks like one of these stays as it is: card numbers with a wrong check
digit, addresses with a part over 255, days that no calendar has. A date with slashes is
read as month/day/year, and as day/month/year where the first gives no day.

Defined results: a null text stays null. Texts without personal data stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.text import quoted

ROUNDS = 6
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}+"
#: The usual groups of a card number, which a number before it must not take for the end of a phone number.
GROUPED_CARD = r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)"
#: A country code or brackets mark any number as a phone number; without them, only codes from 200 up do.
PHONES = [
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
    r"(?:1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}",
    r"1[ .-]\d{3}[ .-]\d{3}[ .-]\d{4}",
    rf"1?[2-9]\d\d[ .-][2-9]\d\d[ .-](?!{GROUPED_CARD})\d{{4}}",
]
PHONE = rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SECURITY_NUMBER = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?:(?=T\d\d)|(?![\w/-]|\.\d))"
OTHERS = "|".join([EMAIL, PHONE, ADDRESS, SECURITY_NUMBER, DATE])
#: A row of digit groups that may hold card numbers among other numbers.
GROUP = r"\d++(?!-?[^\W\d])"
CARDS = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!{OTHERS}){GROUP})*+"
#: How a card number may begin a row, likeliest first: unbroken, or so many digits in groups of three or more.
CARD_LAYOUTS = [r"^\d{13,19}(?!\d)[ -]?"] + [
    rf"^(?=\d{{4}})\d(?:(?:[ -](?=\d{{3}}))?\d){{{digits - 1}}}(?!\d)[ -]?" for digits in (16, 15, 14, 19, 13, 18, 17)
]
#: A row is searched in pieces of so many groups; what may still belong to a card number goes on to the next piece.
PIECE = r"(?:\d++[ -]?){1,100}+"
LONGEST_CARD = 19 + 5
PERSONAL = f"{OTHERS}|{CARDS}"
#: Days from 1900-01-01 to 2099-12-31: 73,049, which is 17 x 4,297.
FIRST_DAY, DAY_LIMITS = "1900-01-01", (17, 4297)


def whole(a: Column, b: Column | int) -> Column:
    """The integer quotient."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def permuted(value: Column, high_limit: Column, low_limit: Column, key: Column) -> Column:
    """The number below ``high_limit * low_limit`` that takes the place of ``value``."""
    parts = F.struct(
        whole(value, low_limit).cast("long").alias("high"),
        (value % low_limit).cast("long").alias("low"),
        high_limit.cast("long").alias("high_limit"),
        low_limit.cast("long").alias("low_limit"),
    )

    def moved(turn: Column, part: Column, other: Column, limit: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, turn, other), 256)
        return (part + F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")) % limit

    def step(now: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, moved(turn, now["high"], now["low"], now["high_limit"])).otherwise(now["high"]).alias("high"),
            F.when(even, now["low"]).otherwise(moved(turn, now["low"], now["high"], now["low_limit"])).alias("low"),
            now["high_limit"].alias("high_limit"),
            now["low_limit"].alias("low_limit"),
        )

    turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(turns, parts, step, lambda now: now["high"] * now["low_limit"] + now["low"])


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def padded(number: Column, digits: int | Column) -> Column:
    return F.lpad(number.cast("string"), digits, "0")


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order and all else in place."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(now: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(now["text"], F.when(is_digit, F.substr(digits, now["next"], F.lit(1))).otherwise(char)).alias("text"),
            F.when(is_digit, now["next"] + 1).otherwise(now["next"]).alias("next"),
        )

    return F.aggregate(F.split(value, ""), state, put, lambda now: now["text"])


def check_digit(body: Column) -> Column:
    """The Luhn digit that makes the digits before it a valid card number."""

    def add(total: Column, digit: Column, i: Column) -> Column:
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    digits = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.struct(c.cast("int").alias("digit"), i.alias("i")))
    total = F.aggregate(digits, F.lit(0), lambda total, x: add(total, x["digit"], x["i"]))
    return ((10 - total % 10) % 10).cast("string")


def is_card(value: Column) -> Column:
    digits = digits_of(value)
    body = F.left(digits, F.length(digits) - 1)
    return F.length(digits).between(13, 19) & (check_digit(body) == F.right(digits, F.lit(1)))


def card(value: Column, key: Column) -> Column:
    """The first digit, which names the kind of issuer, stays; the check digit follows the others."""
    digits = digits_of(value)
    inner = F.length(digits) - 2
    low = F.pow(F.lit(10), whole(inner, 2)).cast("long")
    high = F.pow(F.lit(10), inner - whole(inner, 2)).cast("long")
    number = F.substr(digits, F.lit(2), inner).cast("long")
    body = F.concat(F.left(digits, F.lit(1)), padded(permuted(number, high, low, key), inner))
    return F.when(is_card(value), refilled(value, F.concat(body, check_digit(body)))).otherwise(value)


def cards(row: Column, key: Column) -> Column:
    """A row of digit groups with its card numbers replaced; an expiry date or security code beside them stays.

    Where no card number stands among the groups, the whole row may be one in unusual groups.
    """

    def step(now: Column, may_go_on: Column) -> Column:
        starts = F.array(*[F.regexp_extract(now["rest"], layout, 0) for layout in CARD_LAYOUTS])
        group = F.regexp_extract(now["rest"], r"^\d+[ -]?", 0)
        taken = F.coalesce(F.get(F.filter(starts, is_card), F.lit(0)), group)

        def after(x: Column) -> Column:
            rest = F.substr(now["rest"], F.length(x) + 1)
            return F.struct(F.concat(now["text"], card(x, key)).alias("text"), rest.alias("rest"))

        waits = may_go_on & (F.length(now["rest"]) <= LONGEST_CARD + 1)
        return F.when(waits, now).otherwise(F.get(F.transform(F.array(taken), after), F.lit(0)))

    def add_piece(now: Column, piece: Column) -> Column:
        row = F.concat(now["rest"], piece["text"])
        groups = F.transform(F.regexp_extract_all(row, F.lit(r"\d+"), F.lit(0)), lambda _: piece["may_go_on"])
        found = F.aggregate(groups, F.struct(F.lit("").alias("text"), row.alias("rest")), step)
        return F.get(F.transform(F.array(found), lambda x: F.struct(F.concat(now["text"], x["text"]).alias("text"), x["rest"].alias("rest"))), F.lit(0))

    texts = F.regexp_extract_all(row, F.lit(PIECE), F.lit(0))
    pieces = F.transform(texts, lambda text, i: F.struct(text.alias("text"), (i < F.size(texts) - 1).alias("may_go_on")))
    new = F.aggregate(pieces, F.struct(F.lit("").alias("text"), F.lit("").alias("rest")), add_piece, lambda now: now["text"])
    return F.get(F.transform(F.array(new), lambda x: F.when(x == row, card(row, key)).otherwise(x)), F.lit(0))


def phone(value: Column, key: Column) -> Column:
    """The country code stays. Numbers whose area and exchange codes are both from 200 up, as real ones are, stay so."""
    digits = F.right(digits_of(value), F.lit(10))
    area, exchange, line = (F.substring(digits, *span).cast("long") for span in ((1, 3), (4, 3), (7, 4)))
    real = (area >= 200) & (exchange >= 200)
    place = (
        F.when(real, (area - 200) * 800 + exchange - 200)
        .when(area < 200, area * 1000 + exchange)
        .otherwise(200_000 + (area - 200) * 200 + exchange)
    )
    new = permuted(place * 10_000 + line, F.when(real, 640_000).otherwise(360_000), F.lit(10_000), key)
    codes = whole(new, 10_000)
    new_codes = (
        F.when(real, (whole(codes, 800) + 200) * 1000 + codes % 800 + 200)
        .when(codes < 200_000, codes)
        .otherwise((whole(codes - 200_000, 200) + 200) * 1000 + codes % 200)
    )
    text = F.concat(padded(new_codes, 6), padded(new % 10_000, 4))
    return refilled(value, F.concat(F.when(F.length(digits_of(value)) == 11, F.lit("1")).otherwise(F.lit("")), text))


def security_number(value: Column, key: Column) -> Column:
    """Areas 000, 666 and 900 up, the group 00 and the serial 0000 are never given out."""
    area, group, serial = (F.substring(value, *span).cast("long") for span in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    new = permuted((place * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key)
    codes = whole(new, 9999)
    new_area = whole(codes, 99) + F.when(whole(codes, 99) >= 665, 2).otherwise(1)
    text = F.concat_ws("-", padded(new_area, 3), padded(codes % 99 + 1, 2), padded(new % 9999 + 1, 4))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    return F.when(valid, text).otherwise(value)


def address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<long>")
    new = permuted(F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n * 256 + x), F.lit(1 << 16), F.lit(1 << 16), key)
    octets = [(F.shiftright(new, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda x: x < 256), F.concat_ws(".", *octets)).otherwise(value)


def date(value: Column, key: Column, pattern: str) -> Column:
    """Null where ``value`` is no day in this pattern.

    Days up to the 12th stay up to it and later ones after it, so a date that can only be
    day/month/year still can only be that, and never equals another's month/day/year.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def late(number: Column) -> Column:
        return F.dayofmonth(F.date_add(first, number.cast("int"))) > 12

    def moved(number: Column) -> Column:
        return permuted(number, F.lit(DAY_LIMITS[0]), F.lit(DAY_LIMITS[1]), key)

    def step(now: Column, _: Column) -> Column:
        fits = late(now["number"]) == now["late"]
        return F.struct(F.when(fits, now["number"]).otherwise(moved(now["number"])).alias("number"), now["late"].alias("late"))

    def walked(number: Column) -> Column:
        """Permuted until on the same side of the 12th again, which takes two or three turns as a rule."""
        start = F.struct(moved(number).alias("number"), late(number).alias("late"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda now: now["number"])

    number = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first).cast("long")
    new = F.get(F.transform(F.array(number), lambda n: F.when(n.isNotNull(), walked(n))), F.lit(0))
    return F.date_format(F.date_add(first, new.cast("int")), pattern)


def email(value: Column, key: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", key, F.lower(value)), 256)
    return F.concat(F.substring(digest, 1, 12), F.lit("@"), F.substring(digest, 13, 8), F.lit(".invalid"))


def pseudonym(value: Column, key: Column) -> Column:
    """What takes the place of one match of PERSONAL."""
    return (
        F.when(value.contains("@"), email(value, key))
        .when(value.rlike(rf"^{ADDRESS}$"), address(value, key))
        .when(value.rlike(rf"^{SECURITY_NUMBER}$"), security_number(value, key))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(date(value, key, "yyyy-MM-dd"), value))
        .when(value.contains("/"), F.coalesce(date(value, key, "MM/dd/yyyy"), date(value, key, "dd/MM/yyyy"), value))
        .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), F.coalesce(date(value, key, "dd.MM.yyyy"), value))
        .when(value.rlike(rf"^{PHONE}$"), phone(value, key))
        .otherwise(cards(value, key))
    )


def found_values(text: Column) -> Column:
    """All matches of PERSONAL in order, valid or not."""
    return F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))


def replaced(text: Column, new_values: Column) -> Column:
    """The text with its matches of PERSONAL replaced in order."""
    between = F.split(text, PERSONAL, -1)
    pairs = F.arrays_zip(between.alias("between"), new_values.alias("new"))
    return F.array_join(F.flatten(F.transform(pairs, lambda x: F.array(x["between"], F.coalesce(x["new"], F.lit(""))))), "")


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts.

    The key is a secret; the same key gives the same pseudonyms. It is read from a table
    of one row, so that no query plan or event log shows it. Repeated rows stay as many
    rows; an empty table gives an empty result.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    rows = docs.select(F.struct(*[docs[quoted(c)] for c in docs.columns]).alias("document"), secret.alias("key"))
    text = F.col("document")[text_col]
    new = F.transform(found_values(text), lambda value: pseudonym(value, F.col("key")))
    may_hold = text.rlike("[0-9@]")  # much faster than the full pattern
    masked = F.when(may_hold, replaced(text, new)).otherwise(text)
    return rows.select(*[(masked if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns])

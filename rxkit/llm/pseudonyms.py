"""Pseudonyms for personal data that keep its format.

Card, telephone, bank account and social security numbers, network addresses and dates are found
by pattern and validated, then permuted by a keyed Feistel network over exactly
the valid values of their format.  A number thus becomes another valid number,
never two the same one, and equal values get equal pseudonyms in all documents.
E-mail addresses and credentials have no such closed set of values; they become keyed
digests in their format.  All of it runs as built-in expressions.

The key becomes part of the query plan, so keep event logs as private as the key.

Some parts stay: the time of day after a date, a telephone extension, and the country and
letters of a bank account.  So do dates before 1800, which belong to nobody alive.

Defined results for odd input: a null text stays null with nothing replaced; numbers
that fail validation stay as they are; repeated rows get equal results; an empty
table gives an empty result.  A column named ``n_private`` is replaced.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.sources.tables import load_table

ROUNDS = 8
#: First day, and two factors of the number of days, of 400 years (after which the calendar repeats) and of one century.
ERA, CENTURY = ("1800-01-01", 189, 773), ("2000-01-01", 75, 487)
MONTH = (
    r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?"
    r"|Aug(?:ust)?|Sep(?:t|tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
DATES = [
    r"\d{4}-\d\d-\d\d", r"\d{4}/\d\d/\d\d", rf"\d{{1,2}} {MONTH} \d{{4}}", rf"{MONTH} \d{{1,2}}, \d{{4}}",
    r"\d{1,2}/\d{1,2}/(?:\d\d)?\d\d", r"\d{1,2}\.\d{1,2}\.\d{4}", r"\d\d\.\d\d\.\d\d", r"\d{1,2}-\d{1,2}-\d{4}",
]

#: Length of an international bank account number (IBAN), and the countries that use it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())

#: What each kind looks like.  None begins inside a word or number, so long runs are passed over once.
#: Numbers and dates check their first character first, as most words have another.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "credential": r"(?i:(?<!\w)(?:password|passwd|token|secret|api_?key) ?[=:] ?\"?)[^\s\"]{8,}",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "account": rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{ACCOUNTS})(?!\w)",
    "phone": (
        r"(?=[\d+(])(?<![\w.+-])(?:\+?1[ .-]?)?(?:(?:\(\d{3}\) ?|\d{3}[ .-])[2-9]\d\d[ .-]\d{4}|[2-9]\d\d[2-9]\d{6})"
        r"(?:(?=x\d)|(?![\w-]))"
    ),
    "social": r"(?=\d)(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "date": rf"(?=[\dADFJMNOS])(?<![\w./-])(?:{'|'.join(DATES)})(?:(?=T\d\d:)|(?![\w/-]|\.\d))",
    "address": r"(?=\d)(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}

#: Numbers with single spaces or hyphens between them, of 13 digits or more in all.  They may hold a card number and others.
_GROUP = r"\d++(?!\w|-(?!\d))"
NUMBERS = rf"(?=\d(?:[ -]?\d){{12}})(?<![\w.-]){_GROUP}(?:[ -]{_GROUP})*+"
#: Each may follow a separator; usual cards have one separator throughout, so spaces don't follow a hyphen.
USUAL_CARDS = [
    r"[ -]?(\d{13,19})",
    *[
        before + shape.replace("_", mark)
        for before, mark in ((" ?", " "), ("[ -]?", "-"))
        for shape in (r"(\d{4}(?:_\d{4}){3})", r"(\d{4}_\d{6}_\d{4,5})", r"(\d{4}(?:_\d{4}){3}_\d{3})")
    ],
]
OTHER_CARDS = [rf"[ -]?(\d(?:[ -]?\d){{{n - 1}}})" for n in range(19, 12, -1)]
#: A letter before a number says how many digits of a card begin there.
CARD_MARKS = "abcdefg"
MARKED_CARD = "|".join(rf"{mark}\d(?:[ a-g-]*\d){{{n - 1}}}" for n, mark in enumerate(CARD_MARKS, 13))


def _digest(key: str, *parts: Column | str) -> Column:
    """A keyed SHA-256 in hexadecimal digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """Maps the pair (``left`` < ``lefts``, ``right`` < ``rights``) to another such pair, one to one."""

    def shift(i: Column, other: Column) -> Column:
        return F.conv(F.substring(_digest(key, kind, i.cast("string"), other.cast("string")), 1, 12), 16, 10).cast("long")

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["left"], pair["right"]
        return F.when(
            i % 2 == 0, F.struct(((a + shift(i, b)) % lefts).alias("left"), b.alias("right"))
        ).otherwise(F.struct(a.alias("left"), ((b + shift(i, a)) % rights).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        shown = F.when(digit, F.substr(digits, done["next"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["text"], shown).alias("text"), (done["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(shape, ""), start, put, lambda done: done["text"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _number(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("long")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another number of as many digits, at most 36; null for fewer than two."""
    low = F.floor(F.length(digits) / 2).cast("int")
    high = F.length(digits) - low
    lefts, rights = (F.pow(F.lit(10), x).cast("long") for x in (high, low))
    left, right = F.left(digits, high).try_cast("long"), F.right(digits, low).try_cast("long")
    return _let(permute(left, right, lefts, rights, key, kind), lambda p: F.concat(_padded(p["left"], high), _padded(p["right"], low)))


def _card(value: Column, key: str) -> Column:
    """Keeps the first digit and the length; the last digit checks the others."""

    def renumber(digits: Column) -> Column:
        inner = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card")

        def checked(body: Column) -> Column:
            return F.filter(F.transform(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.concat(body, d)), _luhn)[0]

        new = _let(F.concat(F.substring(digits, 1, 1), inner), checked)
        return F.when(_luhn(digits), _let(new, lambda x: _refill(value, x)))

    return _let(_digits(value), renumber)


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _remainder(account: Column) -> Column:
    """The remainder by 97 of a number in which letters stand for 10 to 35."""

    def add(rest: Column, c: Column) -> Column:
        return (rest * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.conv(c, 36, 10).cast("int")) % 97

    return F.aggregate(F.split(F.replace(account, F.lit(" "), F.lit("")), ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Keeps the country and all letters; the two digits after the country check the rest."""
    country, check = F.substring(value, 1, 2), F.substring(value, 3, 2)
    rest = F.substr(value, F.lit(5))
    valid = check.between("02", "98") & (_remainder(F.concat(rest, country, check)) == 1)
    new = _let(_permuted_digits(_digits(rest), key, "account"), lambda digits: _refill(rest, digits))
    return F.when(
        valid, _let(new, lambda x: F.concat(country, _padded(98 - _remainder(F.concat(x, country, F.lit("00"))), 2), x))
    )


def _phone(value: Column, key: str) -> Column:
    """Exchanges stay between 200 and 999, and so do areas, unless they are below 200 before."""

    def renumber(digits: Column) -> Column:
        last = F.right(digits, F.lit(10))
        area, exchange, line = _number(last, 1, 3), _number(last, 4, 3) - 200, _number(last, 7, 4)
        least, areas = (F.when(area < 200, low).otherwise(high) for low, high in ((0, 200), (200, 800)))
        # Areas of 800 exchanges of 10,000 lines, as 100 times the areas by 80,000.
        left, right = (area - least) * 100 + F.floor(exchange / 8), (exchange % 8) * 10_000 + line
        pair = permute(left, right, areas * 100, F.lit(80_000), key, "phone")

        def show(p: Column) -> Column:
            new_exchange = (p["left"] % 100) * 8 + F.floor(p["right"] / 10_000)
            new = F.concat(_padded(F.floor(p["left"] / 100) + least, 3), new_exchange + 200, _padded(p["right"] % 10_000, 4))
            return _refill(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), new))

        return _let(pair, show)

    return _let(_digits(value), renumber)


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = _number(value, 1, 3), _number(value, 5, 2), _number(value, 8, 4)
    place = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    pair = permute(place, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")

    def show(p: Column) -> Column:
        index = F.floor(p["left"] / 99) + 1
        return F.concat_ws("-", _padded(index + (index >= 666).cast("int"), 3), _padded(p["left"] % 99 + 1, 2), _padded(p["right"] + 1, 4))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _let(pair, show))


def _address(value: Column, key: str) -> Column:
    def renumber(parts: Column) -> Column:
        numbers = [parts[i].cast("long") for i in range(4)]
        pair = permute(numbers[0] * 256 + numbers[1], numbers[2] * 256 + numbers[3], F.lit(65536), F.lit(65536), key, "address")
        show = _let(pair, lambda p: F.concat_ws(".", *[x.cast("string") for side in ("left", "right") for x in (F.floor(p[side] / 256), p[side] % 256)]))
        return F.when(reduce(lambda a, b: a & b, [n <= 255 for n in numbers]), show)

    return _let(F.split(value, r"\."), renumber)


def _date_form(value: Column, month_first: Column) -> Column:
    """How a date is written, as a pattern for reading and writing it."""
    mark = F.regexp_extract(value, "[/.-]", 0)
    name = F.when(value.rlike("(?<![A-Za-z])[A-Za-z]{3}(?![A-Za-z])"), "MMM").otherwise("MMMM")
    padded = value.rlike(r"^\d\d\D\d\d\D")
    day, month = (F.when(padded, 2 * x).otherwise(x) for x in "dM")
    year = F.when(value.rlike(r"\d{4}$"), "yyyy").otherwise("yy")
    return (
        F.when(value.rlike(r"^\d{4}"), F.concat(F.lit("yyyy"), mark, F.lit("MM"), mark, F.lit("dd")))
        .when(value.rlike("^[A-Z]"), F.concat(name, F.lit(" d, yyyy")))
        .when(value.rlike("[A-Z]"), F.concat(F.lit("d "), name, F.lit(" yyyy")))
        .when(month_first, F.concat(month, mark, day, mark, year))
        .otherwise(F.concat(day, mark, month, mark, year))
    )


def _date(value: Column, key: str) -> Column:
    """Another day of the same 400 years, or century if the year has two digits, written alike.

    Of two numbers before the year, the first is the day unless only the month fits.
    """
    value = F.regexp_replace(value, "Sept(?!e)", "Sep")
    month_first = value.rlike(r"^\d{1,2}[/.-](?:1[3-9]|[23]\d)[/.-]")
    short = value.rlike(r"^\d{1,2}[/.-]\d{1,2}[/.-]\d\d$")
    start, lefts, rights = (F.when(short, F.lit(c)).otherwise(F.lit(e)) for c, e in zip(CENTURY, ERA, strict=True))
    start = start.cast("date")

    def move(place: Column, i: Column) -> Column:
        # A date with the month first moves on until it can't be read otherwise, so that no other gets the same text.
        done = (i > 0) & (~month_first | (F.day(F.date_add(start, place)) > 12))
        pair = permute(F.floor(place / rights), place % rights, lefts, rights, key, "date")
        return F.when(done, place).otherwise(_let(pair, lambda p: (p["left"] * rights + p["right"]).cast("int")))

    def renumber(form: Column) -> Column:
        place = F.datediff(F.call_function("try_to_date", value, form), start)
        new = F.aggregate(F.sequence(F.lit(0), F.lit(63)), place, move)
        return F.when(place.between(0, lefts * rights - 1), F.call_function("date_format", F.date_add(start, new), form))

    return _let(_date_form(value, month_first), renumber)


def _email(value: Column, key: str) -> Column:
    """The same person and the same domain stay recognisable as such."""
    low = F.lower(value)
    person, domain = _digest(key, "email", low), _digest(key, "domain", F.substring_index(low, "@", -1))
    return F.concat(F.lit("u"), F.substring(person, 1, 12), F.lit("@d"), F.substring(domain, 1, 10), F.lit(".example"))


def _credential(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, r"^\w+ ?[=:] ?\"?", 0)
    secret = F.substr(value, F.length(name) + 1)
    digits = F.repeat(_digest(key, "credential", secret), F.ceil(F.length(secret) / 64).cast("int"))
    return F.concat(name, F.substr(digits, F.lit(1), F.length(secret)))


def _access_key(value: Column, key: str) -> Column:
    return F.concat(F.lit("AKIA"), F.upper(F.substring(_digest(key, "access_key", value), 1, 16)))


KINDS: dict[str, Callable[[Column, str], Column]] = {
    "email": _email,
    "credential": _credential,
    "access_key": _access_key,
    "account": _account,
    "phone": _phone,
    "social": _social,
    "date": _date,
    "address": _address,
    "card": _card,
}


def pseudonym(value: Column, key: str, kinds: Iterable[str] = tuple(KINDS)) -> Column:
    """The pseudonym of one found value; null where it isn't valid."""
    chosen = F.lit(None).cast("string")
    for kind in reversed(list(kinds)):
        chosen = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), KINDS[kind](value, key)).otherwise(chosen)
    return chosen


def _result(value: Column, new: Column) -> Column:
    """``text`` and ``n``, the number of values replaced in it: ``new``, or ``value`` if that is null."""
    return _let(new, lambda x: F.struct(F.coalesce(x, value).alias("text"), x.isNotNull().cast("int").alias("n")))


def _swap(text: Column, pattern: str, new: Callable[[Column], Column], rest: Callable[[Column], Column]) -> Column:
    """Joins the results of ``new`` for what ``pattern`` finds and of ``rest`` for what lies between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.flatten(
        F.zip_with(F.split(text, pattern, -1), found, lambda a, b: F.array(rest(a), new(F.coalesce(b, F.lit("")))))
    )
    return _let(
        parts,
        lambda all_parts: F.struct(
            F.array_join(F.transform(all_parts, lambda p: p["text"]), "").alias("text"),
            F.aggregate(all_parts, F.lit(0), lambda n, p: n + p["n"]).alias("n"),
        ),
    )


def _unchanged(text: Column) -> Column:
    return F.struct(text.alias("text"), F.lit(0).alias("n"))


def _cards(text: Column, shapes: list[str], key: str, rest: Callable[[Column], Column]) -> Column:
    """Replaces the valid cards of these shapes that are made up of whole numbers."""

    def mark(groups: Column) -> Column:
        def begin(group: Column, i: Column) -> Column:
            before = F.when(i > 0, F.right(F.get(groups, i - 1), F.lit(1))).otherwise("")
            ahead = F.concat(before, F.array_join(F.slice(groups, i + 1, 19), ""))
            cards = F.array(*[_digits(F.regexp_extract(ahead, rf"^{shape}(?!\d)", 1)) for shape in shapes])
            size = F.length(F.get(F.filter(cards, lambda c: (c != "") & _luhn(c)), F.lit(0)))
            return F.concat(F.coalesce(F.substr(F.lit(CARD_MARKS), size - 12, F.lit(1)), F.lit("")), group)

        return F.array_join(F.transform(groups, begin), "")

    def plain(marked: Column) -> Column:
        return F.regexp_replace(marked, f"[{CARD_MARKS}]", "")

    marked = _let(F.regexp_extract_all(text, F.lit(r"^\D+|\d+\D*"), F.lit(0)), mark)
    return _let(
        marked,
        lambda m: _swap(
            m, MARKED_CARD,
            lambda card: _let(plain(card), lambda c: _result(c, F.when(c != "", _card(c, key)))),
            lambda between: _let(plain(between), rest),
        ),
    )


def _numbers(text: Column, key: str) -> Column:
    """Looks for cards in their usual groups first, then for other kinds of numbers, then for cards in any groups."""
    kinds = ("phone", "social", "date")
    return _cards(
        text, USUAL_CARDS, key,
        lambda left: _swap(
            left, "|".join(PATTERNS[k] for k in kinds),
            lambda value: _result(value, pseudonym(value, key, kinds)),
            lambda others: _cards(others, OTHER_CARDS, key, _unchanged),
        ),
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_private``, the number of values replaced."""
    kinds = [kind for kind in KINDS if kind != "card"]
    # One check for all kinds keeps the search from trying each of them at every letter of a word.
    pattern = rf"(?<!\w)(?:{'|'.join([NUMBERS, *[PATTERNS[kind] for kind in kinds]])})"

    def new(value: Column) -> Column:
        # What only looks like a bank account may hold other numbers.
        valid = _result(value, pseudonym(value, key, kinds))
        numbers = value.rlike(f"^(?:{NUMBERS})$")
        other = value.rlike(f"^(?:{PATTERNS['account']})$")
        found = F.when(~numbers, valid)
        return _let(found, lambda f: F.when(numbers | (other & (f["n"] == 0)), _numbers(value, key)).otherwise(f))

    # Few texts hold anything; only those are cut up.
    done = docs.withColumn("__done", F.when(F.col("text").rlike(pattern), _swap(F.col("text"), pattern, new, _unchanged)))
    return done.withColumns(
        {
            "text": F.coalesce("__done.text", "text"),
            "n_private": F.coalesce("__done.n", F.lit(0)).cast("long"),
        }
    ).drop("__done")


def pseudonymize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms under the key in the setting ``spark.rxkit.pseudonymKey``.

    Without that setting the key is random, so that pseudonyms agree within this
    result only.
    """
    key = spark.conf.get("spark.rxkit.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymize(load_table(spark, data_dir, "documents").select("doc_id", "text"), key)

"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A Feistel network permutes each kind of value within its own format under a
key: a card number that passes its check digit becomes another one that does, a
date another date, an IP address another address.  The permutation is the same
in every document, so equal values stay linked, and it loses nothing: two values
never share a pseudonym.  The user part of an e-mail address has no bounded
format and gets a keyed digest.

Phone numbers are found in international form and as written within North America,
France, Germany, Spain and Britain; dates in figures, in any usual order.  Dates with
the month's name stay, and so do ten digits in a row that don't begin with 0.  Forms that
other numbers share count only after a word that says what they are: three groups of three
digits after one for a phone, and dates such as 10.04.12 after one for a date.  Long
numbers count as cards if they begin like one and pass its check digit; codes of goods
and books stay.

Only SQL functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "cohortflow.pseudonym.key"
ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[89]|20)[0-9]{2}"
_DAY_2, _MONTH_2 = "(?:0[1-9]|[12][0-9]|3[01])", "(?:0[1-9]|1[0-2])"
# digits are looked for first, since a look back at each place of a text is slow
_DATE_WORD = r"(?=[0-9]{2}[./])(?<=(?iu:\b(?:date|dated|born|birth|dob|on|since|née?|naissance|le|geb|geboren|geburtsdatum|datum|am|vom|nacid[oa]|nacimiento|fecha|el)[ :.]{1,3}))"
_PHONE_WORD = r"(?=[6-9][0-9]{2}[ -])(?<=(?iu:\b(?:phone|call|mobile|fax|tel|tél|téléphone|telefon|telefonnummer|handy|portable|teléfono|móvil|whatsapp)[ :.]{1,3}))"


def _any_of(forms: list[str]) -> str:
    return "(?:" + "|".join(forms) + ")"


def _short_dates(year: str) -> str:
    return _any_of([rf"{_DAY_2}\.{_MONTH_2}\.{year}", f"{_DAY_2}/{_MONTH_2}/{year}", f"{_MONTH_2}/{_DAY_2}/{year}"])


#: A year after 31 can't be taken for a day, nor a date with it for the number of a release.
_SHORT_DATE = _short_dates("[0-9]{2}")
DATE = "|".join([
    rf"(?<![0-9A-Za-z.-]){_YEAR}-{_MONTH_2}-{_DAY_2}(?![0-9A-Za-z-])",
    rf"(?<![0-9A-Za-z./])(?:{_YEAR}/{_MONTH}/{_DAY}|{_YEAR}\.{_MONTH}\.{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}|{_DAY}/{_MONTH}/{_YEAR}|{_MONTH}/{_DAY}/{_YEAR}"
    rf"|{_short_dates('(?:3[2-9]|[4-9][0-9])')}|{_DATE_WORD}{_SHORT_DATE})(?![0-9A-Za-z]|[./][0-9])",
    rf"(?<![0-9A-Za-z./-])(?:{_DAY}-{_MONTH}|{_MONTH}-{_DAY})-{_YEAR}(?![0-9A-Za-z]|-[0-9])",
])
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
_ABROAD = r"(?:\+|(?<![.,-])00)[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?"
_THREES = r"[6-9][0-9]{2}(?:[ -][0-9]{3}){2}"  # 612 345 678, but also 750 000 000
PHONE = "(?<![0-9A-Za-z+])" + _any_of([
    r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    _ABROAD + r"[0-9](?:[ .-]?[0-9]{2}){4}",  # +33 6 12 34 56 78
    _ABROAD + r"[0-9][ .-][0-9]{3,4}[ .-][0-9]{2,4}(?:[ .-][0-9]{2})?",  # +61 2 5550 0123
    _ABROAD + r"\(?[0-9]{2,4}\)?(?:[ ./-]?[0-9]{2,4}){2,3}",
    r"\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    r"0[1-9](?:[ .-][0-9]{2}){4}|(?<!ISBN.{0,5})0[1-9][0-9]{8}",  # 06 12 34 56 78
    r"\(?0[1-9][0-9]{1,3}\)?(?: ?[/-] ?| )(?:[0-9]{5,8}(?:-[0-9]{1,4})?|[0-9]{3,4}(?:[ -][0-9]{2,4}){1,2})",  # 030 12345678
    r"[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}",  # 612 34 56 78
    _PHONE_WORD + _THREES,
]) + "(?![0-9A-Za-z])"
SOCIAL = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
CARD = r"(?<![0-9A-Za-z.-])[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z-])"
PERSONAL = "|".join([EMAIL, DATE, IP, SOCIAL, PHONE, CARD])

#: First day and number of 365-day spans that dates are permuted among, by the digits of their year.
DATES = {4: ("1800-01-01", 400), 2: ("1950-01-01", 100)}
DATE_STEPS = 64  # a permuted date misses its half of the month this often once in 10^13 times


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs with left < left_size and right < right_size."""

    def mask(step: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, half, left_size, right_size), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(
            i % 2 == 0, F.struct(((a + mask(i, b) % left_size) % left_size).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), ((b + mask(i, a) % right_size) % right_size).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 36 digits permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + F.lit(1), "0").cast("long")
    return _let(
        feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), size(half), size(n - half), key, kind),
        lambda pair: F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), n - half, "0")),
    )


def luhn_sum(digits: Column) -> Column:
    """Luhn's sum of a number whose last digit is the check digit."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def is_card(digits: Column) -> Column:
    """Whether a number passes the check digit of cards and isn't a code of 13 digits for goods or books."""
    weighed = F.transform(F.split(digits, ""), lambda d, i: F.coalesce(d.cast("int"), F.lit(0)) * F.when(i % 2 == 0, 1).otherwise(3))
    goods = (F.length(digits) == 13) & (F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0)
    return (F.length(digits) >= 13) & (luhn_sum(digits) % 10 == 0) & ~goods


def _with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn; all else stays in place."""
    marks = F.split(form, "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    done = F.aggregate(
        marks,
        start,
        lambda s, c: F.when(
            c.rlike("^[0-9]$"),
            F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
    )
    return done["text"]


def _card(value: Column, key: str) -> Column:
    """Another card number in the same form; numbers that aren't cards stay."""

    def of(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        checked = _let(
            permuted_digits(body, key, "card"),
            lambda new: F.concat(new, ((F.lit(10) - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10).cast("string")),
        )
        return F.when(is_card(digits), _with_digits(value, checked)).otherwise(value)

    return _let(F.regexp_replace(value, "[^0-9]", ""), of)


def _phone(value: Column, key: str) -> Column:
    """The country code and the 0 before an area code stay."""
    code = F.regexp_extract(value, r"^(?:(?:\+|00)[0-9]{1,3}(?=[ .(-])(?:[ .-]?\(0\))?|\(?0(?=[1-9]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _with_digits(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _ip(value: Column, key: str) -> Column:
    def of(parts: Column) -> Column:
        side = F.lit(1 << 16).cast("long")
        pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], side, side, key, "ip")
        text = _let(
            pair,
            lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256),
        )
        return F.when(F.array_max(parts) < 256, text).otherwise(value)

    return _let(F.split(value, r"\.").cast("array<long>"), of)


def _moved_day(day: Column, short: Column, key: str) -> Column:
    """The date permuted among those in the same part of a month, up to the 12th or after it.

    So 12/31/1999 can't become a date that reads as another one with day and month exchanged.
    """
    first = F.when(short, DATES[2][0]).otherwise(DATES[4][0]).cast("date")
    spans = F.when(short, DATES[2][1]).otherwise(DATES[4][1]).cast("long")
    width = F.lit(365).cast("long")

    def again(state: Column) -> Column:
        at = F.datediff(state["day"], first).cast("long")
        pair = feistel(F.floor(at / 365), at % 365, spans, width, key, "date")
        moved = _let(pair, lambda p: F.date_add(first, (p["a"] * 365 + p["b"]).cast("int")))
        return _let(moved, lambda new: F.struct(new.alias("day"), ((F.dayofmonth(new) > 12) == (F.dayofmonth(day) > 12)).alias("done")))

    start = F.struct(day.alias("day"), F.lit(False).alias("done"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), start, lambda state, _: F.when(state["done"], state).otherwise(again(state)))
    at = F.datediff(day, first)
    return F.when((at >= 0) & (at < spans * 365), walked["day"])


def _date(value: Column, key: str) -> Column:
    """Another date in the same order, with the same separators and as many digits in its year."""

    def of(parts: Column) -> Column:
        year_first, month_first = F.length(parts[0]) == 4, parts[1].cast("int") > 12
        year = F.when(year_first, parts[0]).otherwise(parts[2])
        short = F.length(year) == 2
        century = F.when(~short, "").when(year >= "50", "19").otherwise("20")
        month = F.when(year_first | ~month_first, parts[1]).otherwise(parts[0])
        day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
        padded = (F.length(month) == 2) & (F.length(day) == 2)

        def written(new: Column) -> Column:
            y = F.when(short, F.date_format(new, "yy")).otherwise(F.date_format(new, "yyyy"))
            m = F.when(padded, F.date_format(new, "MM")).otherwise(F.date_format(new, "M"))
            d = F.when(padded, F.date_format(new, "dd")).otherwise(F.date_format(new, "d"))
            mark = F.regexp_extract(value, "[./-]", 0)
            return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))

        known = F.try_to_date(F.concat(century, F.concat_ws("-", year, month, day)), "yyyy-M-d")
        return F.coalesce(_let(known, lambda old: _let(_moved_day(old, short, key), lambda new: F.when(new.isNotNull(), written(new)))), value)

    return _let(F.split(value, "[./-]"), of)


def _email(value: Column, key: str) -> Column:
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(user), F.lower(host)), 256), 1, 16), F.lit("@"), host)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PERSONAL matches."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(f"{DATE}|{_SHORT_DATE}"), _date(value, key))
        .when(whole(IP), _ip(value, key))
        .when(whole(SOCIAL), _with_digits(value, permuted_digits(F.regexp_replace(value, "-", ""), key, "social")))
        .when(whole(f"{PHONE}|{_THREES}"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` added.

    A null text stays null with 0 replacements, repeated rows give equal rows, and
    the other columns stay as they are; ``n_chars``, if there, is counted anew.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(PERSONAL), F.lit(0))

    def rebuilt(values: Column) -> Column:
        between = F.split(F.col("text"), PERSONAL, -1)

        def joined(new: Column) -> Column:
            changed = F.aggregate(F.zip_with(values, new, lambda a, b: (a != b).cast("int")), F.lit(0), lambda total, one: total + one)
            text = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(new, i), F.lit("")))), "")
            return F.struct(text.alias("text"), changed.alias("n"))

        own = _let(F.transform(values, lambda v: pseudonym(v, key)), joined)
        return F.when(F.size(values) > 0, own).otherwise(F.struct(F.col("text").alias("text"), F.lit(0).alias("n")))

    place = "_rebuilt"
    while place in (name.lower() for name in docs.columns):
        place = f"_{place}"
    done = docs.withColumn(place, _let(found, rebuilt))
    text = F.col(f"{place}.text")
    columns = {"text": text, "n_replaced": F.col(f"{place}.n")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return done.withColumns(columns).drop(place)


def session_key(spark: SparkSession) -> str:
    """The secret that ``cohortflow.pseudonym.key`` holds; where it isn't set, a random one for the rest of the session."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal values replaced."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"), session_key(spark))

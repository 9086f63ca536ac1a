"""Format-preserving pseudonyms for personal data in text, with native functions only.

Validated numbers (payment cards, phone numbers, national ids, IP addresses), dates, e-mail
addresses and written-out secrets are replaced by keyed permutations of themselves: a Feistel
network maps each value to another of the same format. Equal values get equal pseudonyms in
every document, different values different ones, and without the key neither can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Dates from 1900-01-01 to 2099-12-31: 73,049 days = 17 * 4,297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w])"
# Cards in their usual groups, which end where the card does, whatever digits stand beside it.
# Four digits that read as a month and year, or as a year, start no card.
CARD_GROUPS = (r"(?:6\d{3}(?:[ -]\d{4}){3}[ -]\d{3}|(?!0|1[0-29]|20)\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
               r"|\d{13,19})(?!\w)")
CARD = rf"(?<![\w.-])(?:{CARD_GROUPS}|\d(?:(?![ -]{CARD_GROUPS})[ -]?\d){{12,18}}(?!\w))"
NATIONAL_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
LOCAL_PHONE = r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?:(?=T\d)|(?![\w/-]|\.\d))"
SECRET_LABEL = r"(?i:(?<![a-z])(?:password|passwd|token|secret|api[_-]?key)) ?[=:] ?[\"']?"
SECRET = SECRET_LABEL + r"[A-Za-z0-9_/+-]{8,}"
FOUND = "|".join((EMAIL, DATE, ADDRESS, NATIONAL_ID, LOCAL_PHONE, CARD, PHONE, SECRET))
# The last form that fits a date counts.
DATE_FORMATS = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"))
MOST_STEPS = 60


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _signs(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda sign: sign != "")


def _feistel(first: Column, second: Column, moved, forward: bool) -> Column:
    """Run the rounds on two halves; ``moved(half, other, round, sign)`` shifts one of them."""
    start = F.struct(first.alias("x"), second.alias("y"))
    if forward:
        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.aggregate(rounds, start, lambda state, number: F.struct(
            state.y.alias("x"), moved(state.x, state.y, number, 1).alias("y")))
    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1))
    return F.aggregate(rounds, start, lambda state, number: F.struct(
        moved(state.y, state.x, number, -1).alias("x"), state.x.alias("y")))


def permute_signs(value: Column, key: Column, forward: bool = True) -> Column:
    """Keyed permutation of all texts that have the same kind of sign at each place.

    Lower-case letters, capitals and digits of ASCII stay within their kind; others stay.
    """
    def moved(half: Column, other: Column, number: Column, direction: int) -> Column:
        def shift_all(noise: Column) -> Column:
            def shift(sign: Column, place: Column) -> Column:
                at = F.pmod(place * 4, F.lit(60)) + 1
                step = F.conv(F.substring(noise, at, F.lit(4)), 16, 10).cast("int") * direction
                code = F.ascii(sign)
                result = sign
                for first, count in ((ord("a"), 26), (ord("A"), 26), (ord("0"), 10)):
                    result = F.when(code.between(first, first + count - 1),
                                    F.char(F.pmod(code - first + step, F.lit(count)) + first)).otherwise(result)
                return result
            return F.array_join(F.transform(_signs(half), shift), "")
        return _let(F.sha2(F.concat_ws("|", key, number.cast("string"), other), 256), shift_all)

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), middle),
                      F.substring(value, middle + 1, F.length(value)), moved, forward)
    return _let(halves, lambda both: F.concat(both.x, both.y))


def permute_number(number: Column, parts: tuple[int, int], key: Column, forward: bool = True) -> Column:
    """Keyed permutation of the whole numbers from 0 to the product of ``parts``, less one."""
    high, low = (F.lit(size).cast("long") for size in parts)

    def moved(half: Column, other: Column, turn: Column, direction: int) -> Column:
        noise = F.conv(F.substring(F.sha2(F.concat_ws("|", key, turn.cast("string"), other.cast("string")), 256),
                                   1, 12), 16, 10).cast("long")
        # Forward rounds 0, 2, ... change the high half; backward rounds see them in the same place.
        return F.pmod(half + noise * direction, F.when(turn % 2 == 0, high).otherwise(low))

    halves = _feistel(F.floor(number / low).cast("long"), F.pmod(number, low), moved, forward)
    return _let(halves, lambda both: both.x * low + both.y)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _laid_out(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.zip_with(F.split(form, "[0-9]", -1), _signs(digits),
                                   lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _card(value: Column, key: Column) -> Column:
    """Payment cards keep their length and a valid check digit.

    Of 19 digits in groups that fail the check, the last three may be a security code.
    """
    def changed(digits: Column) -> Column:
        body = permute_signs(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return _let(body, lambda head: F.concat(head, F.element_at(F.filter(
            F.array(*(F.lit(str(digit)) for digit in range(10))),
            lambda digit: F.call_function("luhn_check", F.concat(head, digit))), 1)))

    def checked(form: Column, otherwise: Column) -> Column:
        return _let(_digits(form), lambda digits: F.when(
            F.call_function("luhn_check", digits), _laid_out(form, changed(digits))).otherwise(otherwise))

    shorter = F.substring(value, 1, 19)
    return checked(value, F.when(value.rlike(r"\A(?:\d{4}[ -]){4}\d{3}\z"), F.concat(
        checked(shorter, shorter), F.substring(value, 20, 4))).otherwise(value))


def _phone(value: Column, key: Column) -> Column:
    """Phone numbers keep their country code and layout."""
    code = F.regexp_extract(value, r"\A\+[0-9]{1,3}", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _laid_out(rest, permute_signs(_digits(rest), key)))


def _national_id(value: Column, key: Column) -> Column:
    """Ids as area-group-serial; areas 000, 666 and from 900 on, and zero parts, are invalid."""
    area, group, serial = (F.split(value, "-")[place].cast("long") for place in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(changed: Column) -> Column:
        place = F.floor(changed / (99 * 9999))
        return F.concat_ws(
            "-", F.lpad((place + F.when(place >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
            F.lpad((F.pmod(F.floor(changed / 9999), F.lit(99)) + 1).cast("string"), 2, "0"),
            F.lpad((F.pmod(changed, F.lit(9999)) + 1).cast("string"), 4, "0"))
    return F.when(valid, _let(permute_number(number, (898 * 99, 9999), key), written)).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    """IP addresses: four numbers up to 255."""
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    return F.when(F.forall(parts, lambda part: part < 256), _let(
        permute_number(number, (1 << 16, 1 << 16), key),
        lambda changed: F.concat_ws(".", *(F.pmod(F.shiftright(changed, shift), F.lit(256)).cast("string")
                                           for shift in (24, 16, 8, 0))))).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Dates keep their way of writing; impossible dates and other centuries stay.

    A day has the same pseudonym however it is written. With slashes the day comes first if
    it can. Days up to the 12th and later ones stay among themselves, so a pseudonym reads the
    same way round as its date.
    """
    first, count = F.lit(FIRST_DAY).cast("date"), DAY_PARTS[0] * DAY_PARTS[1]

    def date_of(day: Column) -> Column:
        return F.date_add(first, day.cast("int"))

    def changed(day: Column) -> Column:
        # The permutation is followed until it meets a day of the same kind again.
        late = F.dayofmonth(date_of(day)) > 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), permute_number(day, DAY_PARTS, key), lambda at, _: F.when(
            (F.dayofmonth(date_of(at)) > 12) == late, at).otherwise(permute_number(at, DAY_PARTS, key)))

    result = value
    for mark, form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first).cast("long")
        result = F.when(F.contains(value, F.lit(mark)) & day.between(0, count - 1),
                        F.date_format(date_of(_let(day, changed)), form)).otherwise(result)
    return result


def _after(value: Column, label: str, key: Column) -> Column:
    """The part behind ``label`` changed, the label kept."""
    head = F.regexp_extract(value, label, 0)
    return F.concat(head, permute_signs(F.substring(value, F.length(head) + 1, F.length(value)), key))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; values that fail their kind's check stay as they are."""
    def is_a(pattern: str) -> Column:
        return value.rlike(rf"\A(?:{pattern})\z")

    email = F.concat(permute_signs(F.substring_index(value, "@", 1), key), F.lit("@"),
                     F.substring_index(value, "@", -1))
    return (F.when(is_a(EMAIL), email)
            .when(is_a(DATE), _date(value, key))
            .when(is_a(ADDRESS), _address(value, key))
            .when(is_a(NATIONAL_ID), _national_id(value, key))
            .when(is_a(LOCAL_PHONE) | is_a(PHONE), _phone(value, key))
            .when(is_a(CARD), _card(value, key))
            .otherwise(_after(value, SECRET_LABEL, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced by pseudonyms.

    All rows and columns are kept, and a text keeps its length but for dates and addresses
    written with more or fewer digits. Texts without such data, empty texts and nulls come
    back unchanged. ``key`` is the secret that links and could undo the pseudonyms.
    """
    text, secret = F.col("text"), F.lit(key)
    values = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)),
                         lambda value: pseudonym(value, secret))
    rebuilt = F.array_join(F.zip_with(F.split(text, FOUND, -1), values,
                                      lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return documents.withColumn("text", F.when(text.rlike(FOUND), rebuilt).otherwise(text))

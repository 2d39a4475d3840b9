"""Replacing personal data by pseudonyms of the same format, with built-in functions alone.

Each format says how to find and validate a value, how to read it as bounded integers, and how to
write such integers back into the value's layout. In between, a keyed Feistel network permutes them.
Equal values therefore get equal pseudonyms in every document and whatever their punctuation,
different values get different ones, and no table of values is kept or shuffled.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.expressions import find_all, let, replace_each
from marketbars.llm.feistel import field, in_range, permute
from marketbars.operators.joins import make_unique_column_name


@dataclass(frozen=True)
class PiiFormat:
    """A kind of personal data. A match is valid if it passes ``check`` and its ``fields`` are in range."""

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    check: Callable[[Column], Column] = lambda value: F.lit(True)


def with_pseudonyms(
    docs: DataFrame, key: str, kinds_column: str = "pseudonyms"
) -> DataFrame:
    """Pseudonymise ``text``, and add a column with the kind of each replaced value, in text order.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and the local
    parts of e-mail addresses are replaced. Texts keep their length, and pseudonyms are valid values.
    A value is sought at every place where one can begin, also within a match that fails its validation.
    Of valid values that overlap, the first is taken, and all else stays as it is. Null and empty texts
    stay so and get an empty list. Texts of any length are covered in full, and repeated rows get equal results.

    Whoever knows the key can undo the replacement. A value derived from it, and just as good, is a
    constant of the plan, so plans and event logs need the same protection as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = F.col("text")
    outcomes = F.col(kinds_column)
    has_digit_or_at_sign = ~text.rlike(r"\A[^0-9@]*+\z")
    stretches = F.when(
        has_digit_or_at_sign, find_all(text, _PII_SPAN_PATTERN)
    ).otherwise(F.array())
    rewritten = F.transform(
        stretches, lambda stretch: _pseudonymize_span(stretch, secret)
    )
    return docs.withColumn(kinds_column, rewritten).withColumns(
        {
            "text": F.when(
                F.size(outcomes) > 0,
                replace_each(text, _PII_SPAN_PATTERN, outcomes["text"]),
            ).otherwise(text),
            kinds_column: F.flatten(outcomes["kinds"]),
        }
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Like ``with_pseudonyms``, but only ``text`` changes and no column is added."""
    kinds_column = make_unique_column_name("kinds", docs)
    return with_pseudonyms(docs, key, kinds_column).drop(kinds_column)


def _pseudonymize_span(stretch: Column, secret: str) -> Column:
    """The ``text`` to put in place of a stretch, and the ``kinds`` of the values that it replaces.

    The stretch is cut into pieces wherever a match begins. The part of a pseudonym that reaches beyond its
    piece is ``pending`` for the next ones, whose own matches overlap it and are passed over.
    """

    def state_of(text: Column, kinds: Column, pending: Column) -> Column:
        return F.struct(
            text.alias("text"), kinds.alias("kinds"), pending.alias("pending")
        )

    def step(state: Column, found: Column) -> Column:
        def advanced(outcome: Column) -> Column:
            new = F.coalesce(outcome["text"], state["pending"])
            piece = found["piece"]
            text = F.concat(
                state["text"],
                F.left(new, F.length(piece)),
                F.substr(piece, F.length(new) + 1),
            )
            kinds = F.concat(state["kinds"], F.array_compact(F.array(outcome["kind"])))
            return state_of(text, kinds, F.substr(new, F.length(piece) + 1))

        return let(
            F.when(
                state["pending"] == "",
                _pseudonymize_longest_match(found["match"], secret),
            ),
            advanced,
        )

    pieces = F.split(stretch, f"(?={_PII_VALUE_PATTERN})")
    matches = F.regexp_extract_all(stretch, F.lit(f"(?=({_PII_VALUE_PATTERN}))"), 1)
    paired = F.zip_with(
        pieces,
        matches,
        lambda piece, match: F.struct(piece.alias("piece"), match.alias("match")),
    )
    return F.aggregate(
        paired, state_of(F.lit(""), F.array().cast("array<string>"), F.lit("")), step
    )


def _pseudonymize_longest_match(match: Column, secret: str) -> Column:
    """A spaced IBAN takes in the numbers that follow it, so a match is tried again without its last groups."""

    def retried(outcome: Column, value: Column) -> Column:
        is_possible = (value == match) | (F.length(value) >= _MIN_SPACED_IBAN_LENGTH)
        return F.coalesce(
            outcome, F.when(is_possible, _pseudonymize_value(value, secret))
        )

    groups = F.split(match, " ")
    values = F.transform(
        F.sequence(F.size(groups), F.lit(1)),
        lambda size: _join_numbers(F.slice(groups, 1, size), " "),
    )
    return F.aggregate(
        values, F.lit(None).cast("struct<kind: string, text: string>"), retried
    )


def _pseudonymize_value(value: Column, secret: str) -> Column:
    """The ``kind`` of a value and the ``text`` to put in its place, or null for an invalid one."""

    def reading(form: PiiFormat) -> Column:
        parsed = F.struct(
            F.lit(form.kind).alias("kind"), form.fields(value).alias("fields")
        )
        return F.when(
            value.rlike(rf"\A(?:{form.pattern})\z"), F.when(form.check(value), parsed)
        )

    def written(kind: Column, numbers: Column) -> Column:
        text = F.coalesce(
            *(
                F.when(kind == form.kind, form.write(value, numbers))
                for form in PII_FORMATS
            )
        )
        return F.struct(kind.alias("kind"), text.alias("text"))

    def replaced(parsed: Column) -> Column:
        kind, fields = parsed["kind"], parsed["fields"]
        pseudonym = let(
            permute(fields, F.concat(F.lit(secret), kind)),
            lambda numbers: written(kind, numbers),
        )
        return F.when(in_range(fields), pseudonym)

    return let(F.coalesce(*map(reading, PII_FORMATS)), replaced)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _digit_fields(text: Column) -> Column:
    return F.transform(find_all(text, r"\d"), lambda digit: field(digit, 0, 9))


def _join_numbers(numbers: Column, separator: str = "") -> Column:
    return F.array_join(numbers.cast("array<string>"), separator)


def _replace_digits(value: Column, digits: Column) -> Column:
    """The value's punctuation around other digits."""
    return replace_each(value, r"\d", find_all(digits, r"\d"))


def _luhn_remainder(digits: Column) -> Column:
    from_the_right = find_all(F.reverse(digits), r"\d").cast("array<int>")
    digit_sum_of_double = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        from_the_right,
        lambda digit, place: F.when(
            place % 2 == 1, digit_sum_of_double[digit]
        ).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


_CARD_PATTERN = r"[2-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})|[01]\d{15}"


def _card_fields(value: Column) -> Column:
    """All digits but the first, which names the card's industry, and the check digit."""
    return _digit_fields(F.substring(value, 2, F.length(value) - 2))


def _format_card(value: Column, numbers: Column) -> Column:
    body = F.concat(F.substring(value, 1, 1), _join_numbers(numbers))
    check_digit = F.pmod(-_luhn_remainder(F.concat(body, F.lit("0"))), 10)
    return _replace_digits(value, F.concat_ws("", body, check_digit))


# No country has fewer than Norway's 15 characters, which are written in four groups.
_MIN_SPACED_IBAN_LENGTH = 18


def _iban_remainder(country_and_check: Column, account: Column) -> Column:
    characters = find_all(F.concat(account, country_and_check), "[0-9A-Z]")
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda rest, number: (rest * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )


def _iban_account(value: Column) -> Column:
    return F.substr(value, F.lit(5))


def _format_iban(value: Column, numbers: Column) -> Column:
    country = F.substring(value, 1, 2)
    account = _replace_digits(_iban_account(value), _join_numbers(numbers))
    return F.format_string(
        "%s%02d%s",
        country,
        98 - _iban_remainder(F.concat(country, F.lit("00")), account),
        account,
    )


_UNISSUED_SSN_AREA = 666


def _ssn_fields(value: Column) -> Column:
    area = F.substring(value, 1, 3).cast("int")
    issued_area = field(area - (area > _UNISSUED_SSN_AREA).cast("int"), 1, 898)
    return F.array(
        issued_area,
        field(F.substring(value, 5, 2), 1, 99),
        field(F.substring(value, 8, 4), 1, 9999),
    )


def _format_ssn(_: Column, numbers: Column) -> Column:
    area = numbers[0] + (numbers[0] >= _UNISSUED_SSN_AREA).cast("int")
    return F.format_string("%03d-%02d-%04d", area, numbers[1], numbers[2])


def _phone_fields(value: Column) -> Column:
    """The area code, exchange and line of a North American number.

    Codes below 200 are not issued. Such a number may be a mistyped real one, so it is replaced by its like.
    """

    def code(digits: Column) -> Column:
        return F.when(digits < "200", field(digits, 0, 199)).otherwise(
            field(digits, 200, 999)
        )

    area, exchange, line = (
        F.substring(_extract_digits(value), *place)
        for place in ((-10, 3), (-7, 3), (-4, 4))
    )
    return F.array(code(area), code(exchange), field(line, 0, 9999))


def _format_phone(value: Column, numbers: Column) -> Column:
    country = F.left(_extract_digits(value), F.length(_extract_digits(value)) - 10)
    return _replace_digits(
        value,
        F.format_string("%s%03d%03d%04d", country, numbers[0], numbers[1], numbers[2]),
    )


def _international_phone_fields(value: Column) -> Column:
    """All digits but the first three, which hold the country code."""
    return _digit_fields(F.substr(_extract_digits(value), F.lit(4)))


def _format_international_phone(value: Column, numbers: Column) -> Column:
    return _replace_digits(
        value,
        F.concat(F.substring(_extract_digits(value), 1, 3), _join_numbers(numbers)),
    )


def _ipv4_fields(value: Column) -> Column:
    """Each octet keeps its number of digits."""
    lowest = F.lit([0, 10, 100])
    highest = F.lit([9, 99, 255])
    return F.transform(
        F.split(value, r"\."),
        lambda octet: field(
            octet, lowest[F.length(octet) - 1], highest[F.length(octet) - 1]
        ),
    )


# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_PERIODS = 17
_DAYS_PER_PERIOD = 4297


def _date_fields(value: Column) -> Column:
    day_first = F.regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    iso = F.regexp_replace(day_first, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    day_no = F.datediff(iso.try_cast("date"), F.lit(_FIRST_DAY))
    period = field(F.floor(day_no / _DAYS_PER_PERIOD), 0, _PERIODS - 1)
    return F.array(period, field(day_no % _DAYS_PER_PERIOD, 0, _DAYS_PER_PERIOD - 1))


def _format_date(value: Column, numbers: Column) -> Column:
    day = F.date_add(
        F.lit(_FIRST_DAY), (numbers[0] * _DAYS_PER_PERIOD + numbers[1]).cast("int")
    )
    layout = (
        F.when(value.contains("."), "$3.$2.$1")
        .when(value.contains("/"), "$2/$3/$1")
        .otherwise("$0")
    )
    return F.regexp_replace(day.cast("string"), F.lit(r"(\d+)-(\d+)-(\d+)"), layout)


# The first and last of unbroken runs of digits and of Latin, Greek and Cyrillic letters.
_ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "ßö",
    "øÿ",
    "Āſ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЯ",
    "аџ",
)
_ALPHANUMERIC = "".join(f"{first}-{last}" for first, last in _ALPHABETS)
_LOCAL_PART_CHAR_PATTERN = f"[{_ALPHANUMERIC}](?=.*@)"


def _email_fields(value: Column) -> Column:
    """Digits stay digits, and letters stay in their alphabet."""

    def in_its_class(character: Column) -> Column:
        classes = (
            F.when(
                character.between(first, last),
                field(F.ascii(character), ord(first), ord(last)),
            )
            for first, last in _ALPHABETS
        )
        return F.coalesce(*classes)

    return F.transform(find_all(value, _LOCAL_PART_CHAR_PATTERN), in_its_class)


def _format_email(value: Column, numbers: Column) -> Column:
    characters = F.transform(
        numbers, lambda number: F.format_string("%c", number.cast("int"))
    )
    return replace_each(value, _LOCAL_PART_CHAR_PATTERN, characters)


PII_FORMATS = (
    PiiFormat(
        "email",
        rf"[{_ALPHANUMERIC}_.%+-]{{1,64}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _email_fields,
        _format_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}(?: \d{1,3})?)",
        lambda value: _digit_fields(_iban_account(value)),
        _format_iban,
        lambda value: _iban_remainder(F.substring(value, 1, 4), _iban_account(value))
        == 1,
    ),
    PiiFormat(
        "card",
        _CARD_PATTERN,
        _card_fields,
        _format_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat(
        "social_security",
        r"\d{3}-\d\d-\d{4}",
        _ssn_fields,
        _format_ssn,
        lambda value: ~value.startswith(str(_UNISSUED_SSN_AREA)),
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _phone_fields,
        _format_phone,
    ),
    PiiFormat(
        "international_phone",
        r"\+[2-9](?:[ -]?\d){7,14}",
        _international_phone_fields,
        _format_international_phone,
    ),
    PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _ipv4_fields,
        lambda _, numbers: _join_numbers(numbers, "."),
    ),
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        _date_fields,
        _format_date,
    ),
)

# A value is no part of a longer word or of a dotted number. A time of day may follow it.
_PII_VALUE_PATTERN = (
    rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{'|'.join(form.pattern for form in PII_FORMATS)})"
    r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"
)

# A match and what follows it, up to a character that no value can hold. Matches that overlap share a stretch.
_PII_SPAN_PATTERN = (
    rf"{_PII_VALUE_PATTERN}(?:[{_ALPHANUMERIC}_.%+@()/:-]| (?=[0-9A-Z(]))*+"
)

"""PII formats: how each identifier is matched, validated, parsed into digits and formatted.

Any combination of digit values produces a valid identifier in the same format, so a permutation
of the digit space is a format-preserving permutation of the identifiers.
"""

from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase
from string import digits as decimal_digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from synweave.llm.columns import let
from synweave.llm.feistel import make_digit

# Lowercase accented Latin-1 letters and lowercase basic Cyrillic letters.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß"
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
_MONTHS = "January February March April May June July August September October November December".split()

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)


def interleave(parts: Column, replacements: Column) -> Column:
    """Rejoin the ``parts`` returned by ``split``, inserting ``replacements`` between them."""
    return F.array_join(
        F.zip_with(parts, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


@dataclass(frozen=True)
class Format:
    """An identifier format matched by ``pattern``, a Java regular expression.

    Each character matching ``symbol`` is encoded as a digit in its alphabet. Other characters, such
    as separators, are preserved but not encoded, so a number maps consistently across notations.
    """

    kind: str
    pattern: str
    symbol: str = r"\d"
    alphabets: tuple[str, ...] = (decimal_digits,)

    def is_valid(self, match: Column) -> Column:
        return F.lit(True)

    def valid_part(self, match: Column) -> Column:
        """Return the valid identifier at the start of ``match``, or null if there is none."""
        return F.when(self.is_valid(match), match)

    def read(self, match: Column) -> Column:
        def to_digit(symbol: Column) -> Column:
            def encode(alphabet: Column) -> Column:
                return make_digit(F.position(symbol, alphabet) - 1, F.length(alphabet))

            return let(self._alphabet_of(symbol), encode)

        return F.transform(_extract_matches(match, self.symbol), to_digit)

    def write(self, match: Column, values: Column) -> Column:
        """Format the digit ``values`` as an identifier, preserving the notation of ``match``."""

        def to_symbol(original: Column, value: Column) -> Column:
            return F.substring(self._alphabet_of(original), value.cast("int") + 1, 1)

        symbols = F.zip_with(_extract_matches(match, self.symbol), values, to_symbol)
        return interleave(F.split(match, self.symbol), symbols)

    def _alphabet_of(self, symbol: Column) -> Column:
        matching = F.filter(
            F.lit(list(self.alphabets)), lambda alphabet: alphabet.contains(symbol)
        )
        return F.get(matching, 0)


class EmailAddress(Format):
    """An email address. Unlisted symbols keep their Unicode category and 128-code-point block."""

    def _alphabet_of(self, symbol: Column) -> Column:
        start = F.ascii(symbol).bitwiseAND(-128)
        codes = F.transform(
            F.sequence(start, start + 127), lambda n: F.lpad(F.hex(n), 8, "0")
        )
        block = F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")
        categories = F.lit([r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"\p{Lo}\p{Lm}\p{Lt}"])
        matching = F.filter(
            categories, lambda cat: F.rlike(symbol, F.format_string("[%s]", cat))
        )
        exclude_pattern = F.format_string(
            f"[^%s]|[{''.join(self.alphabets)}]", matching[0]
        )
        return F.coalesce(
            super()._alphabet_of(symbol), F.regexp_replace(block, exclude_pattern, "")
        )


class CardNumber(Format):
    """A payment card number ending in a Luhn check digit."""

    def is_valid(self, match: Column) -> Column:
        return _luhn_remainder(match) == 0

    def write(self, match: Column, values: Column) -> Column:
        def with_check_digit(payload: Column) -> Column:
            check_digit = (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
            return F.concat(payload, check_digit.cast("string"))

        return let(
            F.regexp_replace(super().write(match, values), r"\d$", ""), with_check_digit
        )


class BankAccount(Format):
    """An IBAN: a country code, two mod-97 check digits and the account number."""

    def is_valid(self, match: Column) -> Column:
        return match.rlike(r"(?:\w ?){15}") & (_iban_remainder(match) == 1)

    def valid_part(self, match: Column) -> Column:
        """Return the longest valid prefix, as a trailing word like "EUR" can match as a group."""
        groups = F.split(match, " ")
        counts = F.sequence(F.size(groups), F.lit(1))
        prefixes = F.transform(
            counts, lambda n: F.array_join(F.slice(groups, 1, n), " ")
        )
        return F.get(F.filter(prefixes, lambda prefix: self.is_valid(prefix)), 0)

    def write(self, match: Column, values: Column) -> Column:
        def with_check_digits(iban: Column) -> Column:
            check_digits = 98 - _iban_remainder(F.overlay(iban, F.lit("00"), 3))
            return F.overlay(iban, F.format_string("%02d", check_digits), 3)

        return let(super().write(match, values), with_check_digits)


class SocialSecurityNumber(Format):
    """A US SSN. No field is all zeros, and area numbers 666 and 900 to 999 are never issued."""

    def is_valid(self, match: Column) -> Column:
        return ~match.rlike("^(?:000|666|9)|-00-|0000$")

    def read(self, match: Column) -> Column:
        area, group, serial = (_extract_numbers(match)[index] for index in range(3))
        area_rank = area - (area > 666).cast("int")
        return F.array(
            make_digit(area_rank - 1, 898),
            make_digit(group - 1, 99),
            make_digit(serial - 1, 9999),
        )

    def write(self, match: Column, values: Column) -> Column:
        area, group, serial = (values[index] + 1 for index in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class IpAddress(Format):
    def is_valid(self, match: Column) -> Column:
        return F.array_max(_extract_numbers(match)) < 256

    def read(self, match: Column) -> Column:
        return F.transform(
            _extract_numbers(match), lambda octet: make_digit(octet, 256)
        )

    def write(self, match: Column, values: Column) -> Column:
        return F.array_join(values.cast("array<string>"), ".")


@dataclass(frozen=True)
class CalendarDate(Format):
    """A valid date from 1900 to 2099, formatted with the Spark datetime pattern ``notation``."""

    notation: str = "yyyy-MM-dd"

    def is_valid(self, match: Column) -> Column:
        return self._day(match).between(0, (_LAST_DAY - _FIRST_DAY).days)

    def read(self, match: Column) -> Column:
        high_radix, low_radix = _DAY_RADICES
        offset = self._day(match)
        return F.array(
            make_digit(F.floor(offset / low_radix), high_radix),
            make_digit(offset % low_radix, low_radix),
        )

    def write(self, match: Column, values: Column) -> Column:
        new_date = F.date_add(
            _first_day(), (values[0] * _DAY_RADICES[1] + values[1]).cast("int")
        )
        return F.date_format(new_date, self.notation)

    def _day(self, match: Column) -> Column:
        order = sorted("yMd", key=self.notation.index)
        year, month, day = (
            _extract_matches(match, r"\w+")[order.index(field)] for field in "yMd"
        )
        if "MMMM" in self.notation:
            month = F.find_in_set(month, F.lit(",".join(_MONTHS)))
        return F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), _first_day()
        )


_CASED_ALPHABETS = (ascii_lowercase, ascii_uppercase, _CYRILLIC, _CYRILLIC.upper())
_ADDRESS_ALPHABETS = (
    decimal_digits,
    *_CASED_ALPHABETS,
    _ACCENTED,
    _ACCENTED[:-1].upper() + "ẞ",
)
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"

# Order matters: a candidate uses the first format that both matches and validates it.
FORMATS = (
    # Preserves the top-level domain. A domain has at most 127 labels of up to 63 characters each.
    EmailAddress(
        "email",
        rf"(?<![{_WORD_CHARS}._%+-])[._%+-]*+[{_WORD_CHARS}._%+-]++"
        rf"@(?:[{_WORD_CHARS}-]++\.){{1,126}}[\p{{L}}\p{{M}}]{{2,63}}",
        symbol=r"[\p{L}\p{N}](?![\p{L}\p{M}]{0,62}+$)",
        alphabets=_ADDRESS_ALPHABETS,
    ),
    # Preserves the key name, and hexadecimal values remain hexadecimal.
    Format(
        "secret",
        r"(?i:(?:access|api|auth)?(?:key|token)|password|secret)[\"']? {0,2}[:=] {0,2}[\"']?"
        r"(?=[A-Za-z_+/.-]*+\d)[\w+/.-]{15,}[\w+/-]",
        symbol=r"[A-Za-z\d](?![^:=]{0,20}+[:=])",
        alphabets=(
            decimal_digits,
            "abcdef",
            ascii_lowercase[6:],
            "ABCDEF",
            ascii_uppercase[6:],
        ),
    ),
    BankAccount(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        symbol=r"(?<=.{4})[A-Z\d]",
        alphabets=(decimal_digits, ascii_uppercase),
    ),
    CardNumber(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        symbol=r"\d(?!$)",
    ),
    IpAddress("ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
    SocialSecurityNumber("ssn", r"(?<!\d-)\d{3}-\d{2}-\d{4}(?!-\d)"),
    # Preserves the country code of North American numbers and the first two digits of all others.
    Format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}|[2-9]\d{2} [2-9]\d{2}[ -]\d{4}",
        symbol=r"\d(?=(?:\D*\d){0,9}$)",
    ),
    Format("phone", r"\+[2-9](?:[ ()-]{0,2}\d){7,14}(?!\.\d)", symbol=r"(?<=.{3})\d"),
    CalendarDate("date", r"\d{4}-\d{2}-\d{2}"),
    CalendarDate("date", r"\d{4}/\d{2}/\d{2}", notation="yyyy/MM/dd"),
    CalendarDate("date", r"(?<!\d\.)\d{1,2}\.\d{1,2}\.\d{4}", notation="dd.MM.yyyy"),
    CalendarDate("date", r"\d{1,2}/\d{1,2}/\d{4}", notation="MM/dd/yyyy"),
    CalendarDate("date", r"\d{1,2}/\d{1,2}/\d{4}", notation="dd/MM/yyyy"),
    CalendarDate(
        "date", rf"\d{{1,2}} {_MONTH_PATTERN} \d{{4}}", notation="d MMMM yyyy"
    ),
    CalendarDate(
        "date", rf"{_MONTH_PATTERN} \d{{1,2}}, \d{{4}}", notation="MMMM d, yyyy"
    ),
)


def _first_day() -> Column:
    return F.lit(_FIRST_DAY.isoformat()).cast("date")


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column) -> Column:
    return _extract_matches(text, r"\d+").cast("array<int>")


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(index % 2 == 0, digit).otherwise(doubled)

    terms = F.transform(
        F.reverse(_extract_matches(number, r"\d").cast("array<int>")), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        value = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return F.aggregate(_extract_matches(rotated, r"\w"), F.lit(0), update_remainder)

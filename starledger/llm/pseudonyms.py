"""Format-preserving, keyed pseudonymisation of personally identifiable information (PII).

A value that passes validation for its PII type is encoded as a list of mixed-radix numerals. A Feistel network
encrypts that list with a secret key, and the result is written back in the original format with any check digits
recomputed. Pseudonyms are therefore valid, collision-free and consistent across documents and formats, without
a lookup table or a shuffle. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import calendar
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from starledger.llm.frames import array_sum, let

_ROUNDS = 10

# The years 1900 to 2099 contain 73,049 days, which factors exactly into 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, {_YEAR}",
}

# All day/month strings in a non-leap year whose day cannot be mistaken for a month.
_UNAMBIGUOUS_DAY_MONTHS = [
    f"{day}/{month:02d}"
    for month in range(1, 13)
    for day in range(13, calendar.monthrange(1900, month)[1] + 1)
]

# Avoid matching inside a longer number, version string or hexadecimal token.
_NUMBER_START = r"(?<![0-9A-Za-z])(?<!\d[.-])"
_NUMBER_END = r"(?![a-fA-F]{0,8}\d|[.-]\d)"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation over numeral lists. ``key`` appears in the query plan, so protect plans and event logs."""

    key: str
    reverse: bool = False

    def permute(self, numerals: Column, radices: Column, tweak: str) -> Column:
        """Apply Feistel rounds, each adding keyed hashes of odd-indexed numerals to even-indexed ones or vice versa."""

        def apply_round(state: Column, round_num: Column, radix: Column) -> Column:
            other_half = F.filter(
                state, lambda _, index: index % 2 != round_num % 2
            ).cast("array<string>")

            def shift_numeral(numeral: Column, index: Column) -> Column:
                message = concat_ws(
                    ":",
                    lit(self.key),
                    lit(tweak),
                    size(state),
                    round_num,
                    index,
                    other_half,
                )
                shift = conv(substring(sha2(message, 256), 1, 14), 16, 10).cast("long")
                shifted = pmod(
                    numeral - shift if self.reverse else numeral + shift, radix[index]
                )
                return when(index % 2 == round_num % 2, shifted).otherwise(numeral)

            return transform(state, shift_numeral)

        first, last = (_ROUNDS - 1, 0) if self.reverse else (0, _ROUNDS - 1)
        rounds = sequence(lit(first), lit(last))
        initial = numerals.cast("array<long>")
        return let(
            radices,
            lambda radix: aggregate(
                rounds, initial, lambda state, n: apply_round(state, n, radix)
            ),
        )

    def scramble(self, value: Column, tweak: str) -> Column:
        """Encrypt ASCII digits and letters, preserving character class and case. Other characters are unchanged."""

        def ascii_base(char: Column) -> Column:
            return (
                when(char <= "9", ord("0"))
                .when(char <= "Z", ord("A"))
                .otherwise(ord("a"))
            )

        def encrypt_chars(chars: Column) -> Column:
            numerals = transform(chars, lambda char: F.ascii(char) - ascii_base(char))
            radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
            return zip_with(
                chars,
                self.permute(numerals, radices, tweak),
                lambda c, n: F.char(ascii_base(c) + n),
            )

        return _replace_matches(
            value,
            "[0-9A-Za-z]",
            let(_extract_matches(value, "[0-9A-Za-z]"), encrypt_chars),
        )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``value`` with the corresponding element of ``replacements``."""
    return concat_ws(
        "",
        zip_with(split(value, pattern), replacements, lambda a, b: concat_ws("", a, b)),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, r"\d", _extract_matches(digits, r"\d"))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return (
        array_sum(
            transform(
                _extract_matches(F.reverse(digits), r"\d").cast("array<int>"),
                weight_digit,
            )
        )
        % 10
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number that passes the Luhn check, preserving the first digit (the industry identifier)."""
    digits = _extract_digits(value)
    account = cipher.scramble(substring(digits, 2, length(digits) - 2), "card")

    def add_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10)).cast("string"),
        )

    new_digits = let(concat(substring(digits, 1, 1), account), add_check_digit)
    return when(_luhn_remainder(digits) == 0, _replace_digits(value, new_digits))


def _iban_remainder(prefix: Column, account: Column) -> Column:
    chars = _extract_matches(concat(account, prefix), "[0-9A-Z]")
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, preserving the country code."""
    country = substring(value, 1, 2)
    account = substring(value, 5, 64)

    def build_iban(bban: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - _iban_remainder(concat(country, lit("00")), bban),
            bban,
        )

    is_valid = _iban_remainder(substring(value, 1, 4), account) == 1
    return when(is_valid, let(cipher.scramble(account, "iban"), build_iban))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a valid SSN: area 001 to 899 excluding 666, with non-zero group and serial numbers."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymise_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving any country code and keeping area and exchange codes within 200-999."""
    digits = _extract_digits(value)
    area, exchange, line = (
        substring(digits, *part).cast("int") for part in ((-10, 3), (-7, 3), (-4, 4))
    )
    permuted = cipher.permute(
        array(area - 200, exchange - 200, line), lit([800, 800, 10_000]), "phone"
    )
    country = substring(digits, 1, length(digits) - 10)
    new_digits = let(
        permuted,
        lambda new: format_string(
            "%s%d%d%04d", country, new[0] + 200, new[1] + 200, new[2]
        ),
    )
    return _replace_digits(value, new_digits)


def _pseudonymise_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number of 8 to 15 digits, preserving the first two, which cover most country codes."""
    digits = _extract_digits(value)
    new_digits = concat(
        substring(digits, 1, 2),
        cipher.scramble(substring(digits, 3, 13), "international"),
    )
    return when(length(digits).between(8, 15), _replace_digits(value, new_digits))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address whose four octets are at most 255, preserving each octet's digit count."""
    octets = split(value, r"\.").cast("array<int>")
    offsets = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    permuted = cipher.permute(
        zip_with(octets, offsets, lambda octet, offset: octet - offset), radices, "ip"
    )
    new_address = array_join(
        zip_with(permuted, offsets, lambda n, offset: (n + offset).cast("string")), "."
    )
    return when(array_max(octets) <= 255, new_address)


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid calendar date to another date in the years 1900 to 2099, preserving its format."""
    first_day = lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]

    def apply_format(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(f"^{regex}$"), convert(fmt))
                for fmt, regex in _DATE_LAYOUTS.items()
            )
        )

    def permute_date(days: Column) -> Column:
        permuted = cipher.permute(
            array(floor(days / radix), days % radix), lit(list(_DAY_RADICES)), "date"
        )
        new_date = let(
            permuted,
            lambda new: date_add(first_day, (new[0] * radix + new[1]).cast("int")),
        )
        return when(
            days.isNotNull(),
            let(
                new_date, lambda date: apply_format(lambda fmt: date_format(date, fmt))
            ),
        )

    return let(
        datediff(apply_format(lambda fmt: try_to_date(value, fmt)), first_day),
        permute_date,
    )


def _pseudonymise_day_first_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a valid date like 25/12/1990, keeping the day above 12 to avoid collisions with month-first dates.

    These dates are therefore permuted among themselves, independently of other formats. So are the 49 leap days.
    """
    day_months = split(lit(" ".join(_UNAMBIGUOUS_DAY_MONTHS)), " ")
    year = substring(value, 7, 4).cast("int")
    day_index = array_position(day_months, substring(value, 1, 5)) - 1
    leap_index = floor((year - 1904) / 4)
    regular_day = let(
        cipher.permute(
            array(day_index, year - 1900),
            lit([len(_UNAMBIGUOUS_DAY_MONTHS), 200]),
            "late day",
        ),
        lambda new: format_string(
            "%s/%d", get(day_months, new[0].cast("int")), new[1] + 1900
        ),
    )
    leap_day = let(
        cipher.permute(
            array(floor(leap_index / 7), leap_index % 7), lit([7, 7]), "leap day"
        ),
        lambda new: format_string("29/02/%d", (new[0] * 7 + new[1]) * 4 + 1904),
    )
    return when(day_index >= 0, regular_day).when(
        try_to_date(value, "dd/MM/yyyy").isNotNull(), leap_day
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving the top-level domain."""
    without_tld = regexp_replace(value, r"\.[A-Za-z]+$", "")
    return concat(
        cipher.scramble(without_tld, "email"), lit("."), substring_index(value, ".", -1)
    )


class _PiiType(NamedTuple):
    """A PII type's name, regex pattern and pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL_PII_TYPE = _PiiType(
    "email",
    _EMAIL_LOCAL_CHAR + r"{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _pseudonymise_email,
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_NUMERIC_PII_TYPES = (
    _PiiType("date", rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR}", _pseudonymise_day_first_date),
    _PiiType("date", "|".join(_DATE_LAYOUTS.values()), _pseudonymise_date),
    _PiiType(
        "card",
        r"[2-6]\d{12,18}|[1-9]\d{3}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    _PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    _PiiType("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _PiiType("ip_address", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    _PiiType(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}|\+1 ?[2-9]\d\d ?[2-9]\d\d ?\d{4}",
        _pseudonymise_north_american_phone,
    ),
    _PiiType(
        "phone",
        r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _pseudonymise_international_phone,
    ),
)
_PII_TYPES = (_EMAIL_PII_TYPE, *_NUMERIC_PII_TYPES)
_PII_CANDIDATE_PATTERN = (
    f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_PII_TYPE.pattern}"
    f"|(?=[0-9A-Z+(]){_NUMBER_START}(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)}){_NUMBER_END}"
)


def pseudonymise_text(text: Column, secret: str, reverse: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and ``kinds``, the PII type of each replaced value in order.

    Replaces card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates and email
    addresses. Matches that fail validation are unchanged. Set ``reverse`` to restore the original values.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    cipher = FeistelCipher(hashlib.sha256(secret.encode()).hexdigest(), reverse)

    def pseudonymise_match(value: Column) -> Column:
        def build_replacement(pii_type: _PiiType) -> Column:
            pseudonym = pii_type.pseudonym(value, cipher)
            return struct(
                lit(pii_type.name).alias("kind"),
                value.alias("old"),
                pseudonym.alias("new"),
            )

        return coalesce(
            *(
                when(value.rlike(f"^(?:{pii.pattern})$"), build_replacement(pii))
                for pii in _PII_TYPES
            )
        )

    def apply_replacements(matches: Column) -> Column:
        new_text = _replace_matches(
            text,
            _PII_CANDIDATE_PATTERN,
            transform(matches, lambda value: coalesce(value.new, value.old)),
        )
        replaced = F.filter(matches, lambda value: value.new.isNotNull())
        return struct(new_text.alias("text"), replaced.kind.alias("kinds"))

    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    replacements = transform(
        _extract_matches(text, _PII_CANDIDATE_PATTERN), pseudonymise_match
    )
    return when(text.rlike("[0-9@]"), let(replacements, apply_replacements)).otherwise(
        unchanged
    )


def pseudonymise_documents(
    docs: DataFrame, secret: str, reverse: bool = False
) -> DataFrame:
    """Apply ``pseudonymise_text`` to each row, returning ``doc_id``, ``text``, ``n_replaced`` and distinct ``kinds``.

    Null and empty texts are unchanged, and long texts are never truncated. Duplicate rows get identical results.
    IDs, including nulls, are passed through. Empty input returns no rows.
    """
    result_df = docs.select(
        "doc_id",
        pseudonymise_text(col("text").cast("string"), secret, reverse).alias("result"),
    )
    kinds = array_sort(array_distinct("result.kinds")).alias("kinds")
    return result_df.select(
        "doc_id",
        "result.text",
        size("result.kinds").cast("long").alias("n_replaced"),
        kinds,
    )

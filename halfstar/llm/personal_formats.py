"""PII formats: how each is detected, validated and encoded as mixed-radix digits.

Any digits below their radices decode to a valid value, so permuting them preserves the format.
Everything is implemented as column expressions, and the patterns use Java regex syntax.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    initcap,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_make_timestamp_ntz,
    unhex,
    when,
    zip_with,
)

from halfstar.llm.expressions import nested_literal, let

# Inclusive code point ranges. A character is only replaced by one from the same range.
ALPHABETS = "09 AZ az ÀÖ ØÞ ßö øÿ Āž ΑΡ ΣΩ αω АЯ ая ぁゖ ァヺ 一龥 가힣".split()
MONTHS = (
    "January February March April May June July August September October November December"
).split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
# Dates are permuted among the 17 * 4297 days from 1900 to 2099.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Thai, Lao, Burmese, Khmer, Japanese, Chinese and Korean text can adjoin a value without a space.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿々-鿿가-힣ｦ-ﾟ"
WORD_CHARACTER = rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]"

# A match must not be part of a word, a decimal or a longer dotted or hyphenated number. A hyphen
# next to a number with dots or slashes is allowed, as it denotes a date or address range.
_LEFT_BOUNDARY = rf"(?<!{WORD_CHARACTER}|\d\.)(?:(?<!\d-)|(?<=\d[./]\d{{1,4}}-))"
_RIGHT_BOUNDARY = rf"(?!{WORD_CHARACTER}|\.\d|-\d(?!\d{{0,3}}[./]\d))"
# Digit groups can be separated by no-break, thin or wide spaces as well as regular ones.
_SPACE = r"\p{Zs}"
_GROUP = rf"(?:{_SPACE}\d{{4}})"
# The next four-digit group, unless it starts a date, an address or a card with a different layout.
_NEXT_GROUP = rf"(?:{_GROUP}{_RIGHT_BOUNDARY}(?![年/@]|{_SPACE}\d{{6}}{_SPACE}\d))"
# A number without a checksum must not end partway through a card's four groups.
_SPLIT_CARD = "|".join(
    f"(?<={_GROUP}{{{n}}}){_NEXT_GROUP}{{{4 - n}}}" for n in (1, 2, 3)
)
_NOT_INSIDE_CARD = f"(?!(?:{_SPLIT_CARD})(?!{_NEXT_GROUP}))"
_YEAR = r"(?:19|20)\d\d"


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    gaps = split(text, pattern)
    joined = zip_with(gaps, replacements, lambda gap, new: concat_ws("", gap, new))
    return array_join(joined, "")


def as_match_segment(text: Column, is_value: Column | bool = True) -> Column:
    """Build a match segment struct. Only segments with ``is_value`` set can be replaced."""
    return struct(text.alias("text"), lit(is_value).alias("is_value"))


class Format(ABC):
    """A textual format for one ``kind`` of PII. Equal values of a kind get equal pseudonyms.

    ``pattern`` matches a standalone value. ``in_text`` finds it in text and may also check context.
    """

    def __init__(self, kind: str, pattern: str, in_text: str | None = None):
        self.kind = kind
        self.pattern = pattern
        self.in_text = in_text or pattern

    def pieces(self, match: Column) -> Column:
        """Split a match with overlapping candidates into segments, or return null otherwise."""
        return lit(None)

    def is_valid(self, value: Column) -> Column:
        """Check whether a pattern match is a valid value."""
        return lit(True)

    @abstractmethod
    def encode(self, value: Column) -> Column:
        """Encode a valid value as an array of (``digit``, ``radix``) structs."""

    @abstractmethod
    def decode(self, value: Column, digits: Column) -> Column:
        """Decode ``digits`` into a string formatted like ``value``."""


class SymbolFormat(Format):
    """A format that substitutes each character matching ``varying`` within its own alphabet."""

    def __init__(
        self, kind: str, pattern: str, varying: str, in_text: str | None = None
    ):
        super().__init__(kind, pattern, in_text)
        self._varying = varying

    def encode(self, value: Column) -> Column:
        def encode_symbol(symbol: Column) -> Column:
            return let(
                _find_alphabet(symbol),
                lambda alphabet: _digit_with_radix(
                    F.ascii(symbol) - alphabet["first"], alphabet["size"]
                ),
            )

        return transform(_matches(value, self._varying), encode_symbol)

    def decode(self, value: Column, digits: Column) -> Column:
        def decode_symbol(original: Column, digit: Column) -> Column:
            code_point = _find_alphabet(original)["first"] + digit
            return F.decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        symbols = zip_with(_matches(value, self._varying), digits, decode_symbol)
        return replace_matches(value, self._varying, symbols)


class CardFormat(SymbolFormat):
    """A payment card number that passes the Luhn check, or any 16 evenly grouped digits.

    Lists of years are excluded. The first digit is preserved and the last is chosen to preserve
    the Luhn checksum, so valid numbers stay valid and mistyped ones stay invalid.
    """

    def __init__(self):
        sep, any_sep = f"[{_SPACE}-]", f"[{_SPACE}.-]"
        groups = rf"(?:{sep}\d{{4}}){{3}}|(?:\.\d{{4}}){{3}}|{any_sep}\d{{6}}{any_sep}\d{{4,5}}"
        layouts = rf"\d{{13,19}}|\d{{4}}(?:{groups})"
        super().__init__(
            "card", f"{_LEFT_BOUNDARY}(?:{layouts}){_RIGHT_BOUNDARY}", r"(?<=.)\d(?!$)"
        )

    def is_valid(self, value: Column) -> Column:
        is_candidate = _is_card(value) | _is_evenly_grouped(value, r"\D?")
        return is_candidate & ~_is_list_of_years(value)

    def decode(self, value: Column, digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            checksum_diff = _luhn_sum(value) - _luhn_sum(concat(payload, lit("0")))
            return concat(payload, pmod(checksum_diff, 10).cast("string"))

        return let(
            regexp_replace(super().decode(value, digits), r"\d$", ""),
            append_check_digit,
        )


class CardRunFormat(SymbolFormat):
    """Five or more four-digit groups, where any four consecutive groups may be a card number.

    Among overlapping candidates, those that pass the Luhn check rank highest and those starting
    with a year rank lowest; the leftmost wins ties. If two Luhn-valid candidates overlap, either
    could be the card, so the unselected one's remaining groups are also pseudonymized individually,
    unless they are years. Hyphenated groups may be a serial number, so they must pass the check.
    """

    _PASSING, _MISTYPED, _FROM_YEAR, _NO_CARD = "3210"

    def __init__(self):
        rest = rf"{_NEXT_GROUP}{{4,}}+|(?:-\d{{4}}){{4,}}+{_RIGHT_BOUNDARY}"
        super().__init__("card", r"\d{4}", r"\d", rf"{_LEFT_BOUNDARY}\d{{4}}(?:{rest})")

    def pieces(self, match: Column) -> Column:
        def resolve_overlaps(groups: Column) -> Column:
            """Segment the groups. Every group except the first includes its leading separator."""

            def get_window(start: Column) -> Column:
                first, *rest = (get(groups, start + n) for n in range(4))
                return concat(first.substr(-4, 4), *rest)

            ranks = transform(
                groups, lambda _, start: let(get_window(start), self._rank)
            )
            return let(ranks, lambda ranks: self._cut(groups, ranks, get_window))

        return when(
            match.rlike(f"^{self.in_text}$"),
            let(_matches(match, r"\D?\d+"), resolve_overlaps),
        )

    def _rank(self, window: Column) -> Column:
        is_candidate = _is_evenly_grouped(window, _SPACE) | _is_card(window)
        is_rejected = window.isNull() | ~is_candidate | _is_list_of_years(window)
        return (
            when(is_rejected, self._NO_CARD)
            .when(window.rlike(f"^{_YEAR}"), self._FROM_YEAR)
            .when(_is_card(window), self._PASSING)
            .otherwise(self._MISTYPED)
        )

    def _cut(
        self, groups: Column, ranks: Column, get_window: Callable[[Column], Column]
    ) -> Column:
        def build_segments(marker: Column, index: Column) -> Column:
            separator = get(groups, index).substr(1, 1)
            group = get(groups, index).substr(-4, 4)
            max_rank = greatest(*(get(ranks, index - n) for n in range(4)))
            group_segment = as_match_segment(
                group, (max_rank == self._PASSING) & ~group.rlike(_YEAR)
            )
            segment = when(
                marker == "[", as_match_segment(get_window(index))
            ).otherwise(group_segment)
            separator_segment = as_match_segment(
                when(index > 0, separator).otherwise(""), is_value=False
            )
            return when(marker != "-", array(separator_segment, segment)).otherwise(
                array()
            )

        def mark_windows(markers: Column, rank: str) -> Column:
            """Mark the windows of the given rank whose four groups are still unassigned."""
            return regexp_replace(markers, rf"{rank}\d{{3}}", "[---")

        rank_order = (self._PASSING, self._MISTYPED, self._FROM_YEAR)
        markers = reduce(mark_windows, rank_order, array_join(ranks, ""))
        return flatten(transform(_matches(markers, "."), build_segments))


class IbanFormat(SymbolFormat):
    """A case-insensitive IBAN that passes the mod-97 check. The country code is preserved.

    The country determines the length, so a match never extends into the following words or numbers.
    """

    def __init__(self):
        country_patterns = "|".join(
            rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in IBAN_COUNTRIES.items()
        )
        layout = rf"(?i:{country_patterns})"
        super().__init__(
            "iban",
            rf"(?=..\d){_LEFT_BOUNDARY}{layout}{_RIGHT_BOUNDARY}",
            r"(?<=.{4})\w",
        )

    def is_valid(self, value: Column) -> Column:
        return self._check_digits(value) == substring(value, 3, 2)

    def decode(self, value: Column, digits: Column) -> Column:
        decoded = super().decode(value, digits)
        return let(decoded, lambda iban: overlay(iban, self._check_digits(iban), 3))

    @staticmethod
    def _check_digits(iban: Column) -> Column:
        def update_remainder(remainder: Column, symbol: Column) -> Column:
            return (
                concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97
            )

        rotated = concat(substr(iban, lit(5)), substring(iban, 1, 2), lit("00"))
        return format_string(
            "%02d", 98 - aggregate(_matches(rotated, r"\w"), lit(0), update_remainder)
        )


class SsnFormat(Format):
    """A US Social Security number: no field is zero, and the area is below 900 and not 666.

    Nine digits without separators only match after the label "SSN".
    """

    _FIELD = r"^\d{3}|\d{4}$|\d\d"

    def __init__(self):
        fields = r"(?!000|666|9)\d{3}", r"(?!00)\d\d", r"(?!0000)\d{4}"
        delimited = "|".join(separator.join(fields) for separator in ("-", " ", r"\."))
        labelled = rf"(?=\d)(?<=(?i:ssn)[\W_]{{1,4}}){''.join(fields)}"
        in_text = f"{_LEFT_BOUNDARY}(?:{delimited}|{labelled}){_RIGHT_BOUNDARY}{_NOT_INSIDE_CARD}"
        super().__init__("ssn", r"\D?".join(fields), in_text)

    def encode(self, value: Column) -> Column:
        area, group, serial = (
            _numbers(value, self._FIELD)[field] for field in range(3)
        )
        area_index = area - when(area > 666, 2).otherwise(1)
        return array(
            _digit_with_radix(area_index, 898),
            _digit_with_radix(serial - 1, 9999),
            _digit_with_radix(group - 1, 99),
        )

    def decode(self, value: Column, digits: Column) -> Column:
        area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
        fields = format_string("%03d %02d %04d", area, digits[2] + 1, digits[1] + 1)
        return replace_matches(value, self._FIELD, split(fields, " "))


class Ipv4Format(Format):
    """An IPv4 address. The number of digits in each octet is preserved."""

    # Range boundaries for one-, two- and three-digit octets.
    _BOUNDS = [0, 10, 100, 256]

    def __init__(self):
        octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
        super().__init__(
            "ip", rf"{_LEFT_BOUNDARY}{octet}(?:\.{octet}){{3}}{_RIGHT_BOUNDARY}"
        )

    def encode(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            low, high = self._range(octet)
            return _digit_with_radix(octet.cast("int") - low, high - low)

        return transform(_matches(value, r"\d+"), encode_octet)

    def decode(self, value: Column, digits: Column) -> Column:
        octets = _matches(value, r"\d+")
        new_octets = zip_with(
            octets, digits, lambda octet, digit: self._range(octet)[0] + digit
        )
        return array_join(new_octets.cast("array<string>"), ".")

    def _range(self, octet: Column) -> tuple[Column, Column]:
        bounds = lit(self._BOUNDS)
        return get(bounds, F.length(octet) - 1), get(bounds, F.length(octet))


class Ipv6Format(Format):
    """A public IPv6 address, full or compressed. The first digit, colons and case are preserved."""

    _VARYING = r"(?<=.)\p{XDigit}"

    def __init__(self):
        group = r"(?::\p{XDigit}{1,4})"
        rest = f"(?:{group}{{7}}|{group}{{0,5}}:{group}{{1,6}})"
        super().__init__(
            "ip", _LEFT_BOUNDARY + r"[23]\p{XDigit}{3}" + rest + _RIGHT_BOUNDARY
        )

    def encode(self, value: Column) -> Column:
        symbols = _matches(value, self._VARYING)
        return transform(
            symbols, lambda symbol: _digit_with_radix(conv(symbol, 16, 10), 16)
        )

    def decode(self, value: Column, digits: Column) -> Column:
        address = replace_matches(
            value, self._VARYING, transform(digits, lambda digit: F.hex(digit))
        )
        return let(
            address, lambda ip: when(value.rlike("[A-F]"), ip).otherwise(lower(ip))
        )


class DateFormat(Format):
    """A date from 1900 to 2099, with the fields ``y``, ``m`` and ``d`` in the given ``order``.

    The month style (numeric, full or abbreviated), ordinal notation and letter case are preserved.
    """

    _FIELD = r"(?<!\w)(?!of|OF)\w+"

    def __init__(self, order: str, *layouts: str):
        super().__init__(
            "date",
            rf"{_LEFT_BOUNDARY}(?:{'|'.join(layouts)})(?:{_RIGHT_BOUNDARY}|(?=T\d))",
        )
        self._order = order

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1)

    def encode(self, value: Column) -> Column:
        high, low = DAY_RADICES
        return let(
            self._day_number(value),
            lambda day: array(
                _digit_with_radix(floor(day / low), high),
                _digit_with_radix(day % low, low),
            ),
        )

    def decode(self, value: Column, digits: Column) -> Column:
        new_date = date_add(lit(FIRST_DAY), digits[0] * DAY_RADICES[1] + digits[1])
        number_format = when(value.rlike("[ 年]"), "%d").otherwise("%02d")
        full_name = get(nested_literal(MONTHS, "ARRAY<STRING>"), F.month(new_date) - 1)
        month = (
            when(value.rlike(r"(?i)\b(?!Sept\b)[a-z]{4}|May,? "), full_name)
            .when(value.rlike("[A-Za-z]"), substring(full_name, 1, 3))
            .otherwise(printf(number_format, F.month(new_date)))
        )
        suffix = when(value.rlike(r"\d[A-Za-z]"), _ordinal_suffix(F.day(new_date)))
        fields = {
            "y": F.year(new_date).cast("string"),
            "m": month,
            "d": concat_ws("", printf(number_format, F.day(new_date)), suffix),
        }
        formatted = replace_matches(
            value, self._FIELD, array(*(fields[name] for name in self._order))
        )
        return let(formatted, lambda replacement: _match_case(value, replacement))

    def _day_number(self, value: Column) -> Column:
        year, month, day = (
            _matches(value, self._FIELD)[self._order.index(name)] for name in "ymd"
        )
        short_name = initcap(month.substr(1, 3))
        month_from_name = array_position(
            nested_literal(SHORT_MONTHS, "ARRAY<STRING>"), short_name
        )
        month = coalesce(month.try_cast("int"), month_from_name)
        fields = (year, month, _numbers(day)[0], *[lit(0)] * 3)
        timestamp = try_make_timestamp_ntz(*(field.cast("int") for field in fields))
        return datediff(timestamp.cast("date"), lit(FIRST_DAY))


def _is_card(number: Column) -> Column:
    return number.rlike("^[2-6]") & (_luhn_sum(number) % 10 == 0)


def _is_evenly_grouped(number: Column, separator: str) -> Column:
    return number.rlike(rf"^\d{{4}}({separator})\d{{4}}(?:\1\d{{4}}){{2}}$")


def _is_list_of_years(number: Column) -> Column:
    return number.rlike(rf"^{_YEAR}(?:\D{_YEAR})+$")


def _luhn_sum(number: Column) -> Column:
    digits = _numbers(reverse(number), r"\d")
    terms = transform(digits, lambda digit, index: digit * (1 + index % 2))
    return aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )


def _match_case(original: Column, replacement: Column) -> Column:
    upper = when(~original.rlike("[a-z]"), F.upper(replacement))
    return upper.when(~original.rlike("[A-Z]"), lower(replacement)).otherwise(
        replacement
    )


def _ordinal_suffix(day: Column) -> Column:
    suffix = when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
    return suffix.when(day.isin(3, 23), "rd").otherwise("th")


def _matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _numbers(value: Column, pattern: str = r"\d+") -> Column:
    return _matches(value, pattern).cast("array<int>")


def _digit_with_radix(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _find_alphabet(symbol: Column) -> Column:
    ranges = [
        {"first": ord(first), "size": ord(last) - ord(first) + 1}
        for first, last in ALPHABETS
    ]
    alphabets = nested_literal(ranges, "ARRAY<STRUCT<first INT, size INT>>")
    return element_at(
        F.filter(alphabets, lambda alphabet: alphabet["first"] <= F.ascii(symbol)), -1
    )


# An email address ends where an unspaced script begins, unless it is itself written in one.
_LOCAL = f"[{WORD_CHARACTER}._%+-]"
_ANY_LOCAL = r"[\p{L}\p{N}._%+-]"
_MAILBOX = f"(?<!{_LOCAL}){_LOCAL}{{1,64}}+|(?<!{_ANY_LOCAL}){_ANY_LOCAL}{{1,64}}+(?<!{_LOCAL})"
_DOMAIN = (
    rf"(?:[{WORD_CHARACTER}-]{{1,63}}+\.){{1,8}}[\p{{L}}&&{WORD_CHARACTER}]{{2,}}+"
    r"|(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,}+"
)
_SYMBOL = "[" + "".join(f"{first}-{last}" for first, last in ALPHABETS) + "]"
_MONTH_NAME = rf"{'|'.join(MONTHS)}|(?:Sept|{'|'.join(SHORT_MONTHS)})\.?"
_MONTH = rf"(?=[A-Za-z.]{{3,9}}+,?[ /-]\d)(?i:{_MONTH_NAME})"
_DAY = r"\d\d?(?i:st|nd|rd|th)?"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)
_INTERNATIONAL_PHONE = r"\+[2-9](?:[ ()-]{0,2}\d){7,14}"
_PHONE = f"{_LEFT_BOUNDARY}(?:%s){_RIGHT_BOUNDARY}{_NOT_INSIDE_CARD}"

# If several patterns match at the same position, the first that yields a valid value is used.
FORMATS = (
    SymbolFormat(
        "email", f"(?:{_MAILBOX})@(?:{_DOMAIN})", varying=rf"{_SYMBOL}(?=.*\.)"
    ),
    SymbolFormat(
        "phone", _PHONE % _NORTH_AMERICAN_PHONE, varying=r"\d(?=(?:\D*\d){0,9}$)"
    ),
    SymbolFormat("phone", _PHONE % _INTERNATIONAL_PHONE, varying=r"(?<!\+|\+\d)\d"),
    IbanFormat(),
    CardRunFormat(),
    CardFormat(),
    SsnFormat(),
    Ipv4Format(),
    Ipv6Format(),
    DateFormat(
        "ymd", rf"{_YEAR}[/-]\d\d?[/-]\d\d?", rf"{_YEAR}年\d\d?月\d\d?(?![^日号])"
    ),
    DateFormat("mdy", rf"\d\d?[/-]\d\d?[/-]{_YEAR}", rf"{_MONTH} {_DAY},? {_YEAR}"),
    DateFormat(
        "dmy",
        rf"\d\d?[./-]\d\d?[./-]{_YEAR}",
        rf"\d\d?[/-]{_MONTH}[/-]{_YEAR}",
        rf"{_DAY} (?:of |OF )?{_MONTH},? {_YEAR}",
    ),
)

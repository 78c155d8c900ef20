"""All numbers, addresses, dates and keys in this file are synthetic test data."""

import itertools
import random
import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import IPv4Address, IPv6Address

import pytest
from pyspark.sql.functions import col, lit
from halfstar.llm.corpus import PSEUDONYM_KEY_CONF, get_pseudonym_key
from halfstar.llm.feistel import permute
from halfstar.llm.pseudonyms import pseudonymize, replace_personal_data
from halfstar.sources.tables import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.plain_pseudonyms import ReferencePseudonymizer, luhn_sum

KEY = "a key for tests"

VALUES = {
    "Zoë.o-neil+7@mail.example.com": "email",
    "+1 (017) 555-7713": "phone",
    "415.555.0134": "phone",
    "+44 20 7946 0958": "phone",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "MT84MALT011000012345MTLCAST001S": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "3056 930902 5904": "card",
    "山田.たろう@例子.中国": "email",
    "1234567890123456": "card",
    "667-01-0001": "ssn",
    "203.0.113.42": "ip",
    "1994-12-31": "date",
    "07-03-1985": "date",
    "Sep 17, 1985": "date",
    "02/29/2000": "date",
    "31.12.2099": "date",
    "January 1, 1900": "date",
    "7 March 1985": "date",
    "4111.1111.1111.1111": "card",
    "123 45 6789": "ssn",
    "gb82 west 1234 5698 7654 32": "iban",
}
PII_NEAR_MISSES = (
    "378282246310006 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31 "
    "3.1415926535897932 a4111111111111111 12345678901234567890 4.0 @home 1,000,000 1700000000004, "
    "2018 2019 2020 2021, 1997 1998 1999 2000 2001 2002, order 123456789, they may 3 times"
)


def rewrite(spark, texts, key=KEY, inverse=False):
    result_df = pseudonymize(documents(spark, enumerate(texts)), key, inverse=inverse)
    return [row["text"] for row in sorted(result_df.collect())]


def test_feistel_network_permutes_full_domain_and_round_trips(spark):
    radices, tweak = lit([7, 10, 3]), lit("tweak")
    domain = [
        list(digits) for digits in itertools.product(range(7), range(10), range(3))
    ]
    df = create_literal_df(spark, zip(domain), "plain ARRAY<INT>")
    df = df.withColumn("hidden", permute(col("plain"), radices, KEY, tweak))
    rows = df.withColumn(
        "back", permute(col("hidden"), radices, KEY, tweak, True)
    ).collect()
    assert sorted(row["hidden"] for row in rows) == domain
    assert all(row["back"] == row["plain"] for row in rows)
    assert sum(row["hidden"] == row["plain"] for row in rows) < 8


def test_pseudonymization_preserves_format_and_round_trips(spark):
    def to_format_mask(text):
        return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))

    rows = list(enumerate(f"({value})." for value in VALUES))
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    for (_, old), (_, new, _) in zip(rows, sorted(pseudonymized_df.collect())):
        assert new != old and (
            to_format_mask(new) == to_format_mask(old)
            or re.search("January|March|Sep", old)
        )
    expected = [(*row, [pii_type]) for row, pii_type in zip(rows, VALUES.values())]
    assert_same_rows(pseudonymize(pseudonymized_df, KEY, inverse=True), expected)


def test_random_values_produce_valid_pseudonyms(spark):
    rng = random.Random(0)
    records = [
        (
            f"{rng.randrange(10**16):016}",
            str(IPv4Address(rng.getrandbits(32))),
            str(date(1900, 1, 1) + timedelta(rng.randrange(73_049))),
            f"{rng.randint(667, 899)}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}",
        )
        for _ in range(300)
    ]
    texts = [" ".join(record) for record in records]
    pseudonymized = rewrite(spark, texts)
    for old, new in zip(records, map(str.split, pseudonymized)):
        assert all(a != b and len(a) == len(b) for a, b in zip(old, new, strict=True))
        assert luhn_sum(new[0]) % 10 == luhn_sum(old[0]) % 10
        assert IPv4Address(new[1]) and 1900 <= date.fromisoformat(new[2]).year < 2100
    assert rewrite(spark, pseudonymized, inverse=True) == texts


def test_pseudonyms_are_consistent_per_key_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+14155550134",
        "(415) 555-0134",
    ]
    texts += ["1985-03-07", "March 7, 1985", "ann@example.org", "Ann@Example.org"]
    pseudonymized = rewrite(spark, texts)
    digits = [re.sub(r"\D", "", text) for text in pseudonymized]
    assert digits[0] == digits[1] and digits[2] == "1" + digits[3]
    assert datetime.fromisoformat(pseudonymized[4]) == datetime.strptime(
        pseudonymized[5], "%B %d, %Y"
    )
    assert pseudonymized[6] == pseudonymized[7].lower() and pseudonymized[6].endswith(
        ".org"
    )
    assert not set(pseudonymized) & set(rewrite(spark, texts, key="another key"))


def test_pseudonymizes_values_regardless_of_surrounding_text(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    templates = ["{}", "{} BANK", "{} 12 times", "flight LH42 {}"]
    for value in (iban, card):
        outputs = rewrite(spark, [template.format(value) for template in templates])
        assert outputs[0] != value and outputs == [
            template.format(outputs[0]) for template in templates
        ]


def generate_valid_card_numbers(n_cards):
    rng = random.Random(0)
    numbers = (str(rng.randrange(3 * 10**15, 7 * 10**15)) for _ in itertools.count())
    valid_numbers = (number for number in numbers if luhn_sum(number) % 10 == 0)
    return [
        " ".join(re.findall("....", number))
        for number in itertools.islice(valid_numbers, n_cards)
    ]


def test_card_pseudonym_is_stable_with_overlapping_numeric_matches(spark):
    templates = [
        "{}",
        "2020 {}",
        "{} 2027",
        "1999 2000 {} 2001",
        "card_{}_old",
        "March 3, {}",
    ]
    templates += ["555 123 {}", "123 45 {}", "+49 30 123 {}", "{0} {0}", "{0} {0} {0}"]
    cards = generate_valid_card_numbers(100)
    pseudonymized = rewrite(
        spark, [template.format(card) for card in cards for template in templates]
    )
    for card, outputs in zip(cards, itertools.batched(pseudonymized, len(templates))):
        assert outputs[0] != card and outputs == tuple(
            template.format(outputs[0]) for template in templates
        )


def test_detects_cards_with_unicode_space_and_hyphen_separators(spark):
    separators = ["\N{NO-BREAK SPACE}", "\N{THIN SPACE}", "\N{IDEOGRAPHIC SPACE}", "-"]
    templates = ["{0}", "2020 {0}", "2020{1}{0}", "{0}{1}2027", "{0}{1}{0}"]

    def format_variants(card):
        return [
            template.format(card.replace(" ", sep), sep)
            for sep in separators
            for template in templates
        ]

    cards = generate_valid_card_numbers(20)
    pseudonymized = rewrite(
        spark, ["; ".join([card, *format_variants(card)]) for card in cards]
    )
    for card, text in zip(cards, pseudonymized):
        pseudonym, *variants = text.split("; ")
        assert pseudonym != card and variants == format_variants(pseudonym)


def test_ranges_and_serial_numbers_are_not_detected_as_mistyped_cards(spark):
    texts = [
        "1850-1900 1900-1950",
        "open 0900-1200 1300-1700",
        "1234-5678-9012-3456-7890",
    ]
    assert rewrite(spark, texts) == texts


def test_replaces_all_digit_groups_of_overlapping_luhn_valid_cards(spark):
    text = "4008 4111 1111 1111 1111"
    assert luhn_sum(text[:19]) % 10 == luhn_sum(text[5:]) % 10 == 0
    [pseudonymized] = rewrite(spark, [text])
    assert all(
        old != new for old, new in zip(text.split(), pseudonymized.split(), strict=True)
    )


def test_format_variants_map_to_same_pseudonym(spark):
    variants = [
        ["4111111111111111", "card_4111111111111111", "4111.1111.1111.1111"],
        ["123-45-6789", "ssn 123 45 6789", "SSN: 123456789"],
        ["March 3, 1985", "march 3, 1985", "MARCH 3, 1985"],
        [
            "GB82WEST12345698765432",
            "gb82west12345698765432",
            "GB82 West 1234 5698 7654 32",
        ],
    ]
    pseudonymized = rewrite(spark, sum(variants, []))
    for texts, outputs in zip(variants, itertools.batched(pseudonymized, 3)):
        assert (
            len({re.sub(r"^card_|^ssn|\W", "", text.lower()) for text in outputs}) == 1
        )
        assert all(
            old != new and old.islower() == new.islower()
            for old, new in zip(texts, outputs)
        )


def test_matches_reference_implementation(spark):
    rng = random.Random(1)
    cards = generate_valid_card_numbers(50)
    factories = [
        lambda: rng.choice(cards).replace(" ", rng.choice(["", " ", "-", "."])),
        lambda: " ".join(
            f"{rng.randrange(10**4):04}" for _ in range(rng.randint(1, 9))
        ),
        lambda: f"{rng.randrange(1890, 2110)} {rng.choice(cards)} {rng.randrange(1000, 9999)}",
        lambda: str(rng.randrange(10**12, 10**15)),
        lambda: f"{rng.randrange(1000):03}-{rng.randrange(30):02}-{rng.randrange(10**4):04}",
        lambda: ".".join(str(rng.randrange(280)) for _ in range(4)),
        lambda: f"{rng.randrange(1890, 2110)}-{rng.randint(1, 13):02}-{rng.randint(1, 31):02}",
        lambda: f"({rng.randrange(1000):03}) 555-{rng.randrange(10**4):04}",
        lambda: f"Kim.{rng.randrange(99)}@mail{rng.randrange(9)}.example",
        lambda: f"DE{rng.choice([88, 89])}370400440532013000",
        lambda: "plain words",
    ]
    texts = [", ".join(rng.choice(factories)() for _ in range(8)) for _ in range(300)]
    assert rewrite(spark, texts) == list(
        map(ReferencePseudonymizer(KEY).rewrite, texts)
    )


def test_handles_very_long_card_list(spark):
    cards = generate_valid_card_numbers(3000)
    comma_separated, space_separated = rewrite(
        spark, [", ".join(cards), " ".join(["2020", *cards])]
    )
    assert space_separated == f"2020 {comma_separated.replace(',', '')}"


def test_pseudonymizes_consistently_in_text_without_spaces(spark):
    values = [value for value in VALUES if value.isascii()] + ["ann@example.org"]
    templates = [
        "{}",
        "あ" * 70 + "{}です",
        "号码是{}或者",
        "번호는{}입니다",
        "โทร{}ได้",
        "{0}または{0}",
    ]
    pseudonymized = rewrite(
        spark, [template.format(value) for value in values for template in templates]
    )
    for value, outputs in zip(values, itertools.batched(pseudonymized, len(templates))):
        assert outputs[0] != value and outputs == tuple(
            template.format(outputs[0]) for template in templates
        )


def test_pseudonymizes_both_range_endpoints(spark):
    ranges = [
        ("10.0.0.1", "10.0.0.9"),
        ("01.02.2020", "05.02.2020"),
        ("3/7/1985", "3/9/1985"),
    ]
    pseudonymized = rewrite(
        spark,
        [text for endpoints in ranges for text in (*endpoints, "-".join(endpoints))],
    )
    for endpoints, (start, end, range_text) in zip(
        ranges, itertools.batched(pseudonymized, 3)
    ):
        assert range_text == f"{start}-{end}" and not {start, end} & set(endpoints)


def test_date_variants_preserve_format_and_map_to_same_day(spark):
    def format_variants(day):
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(day.day % 30 % 20, "th")
        ordinal = f"{day.day}{suffix}"
        month_abbr = f"{day:%b}"
        formatted = (
            f"{day}; {day:%B} {ordinal}, {day:%Y}; {ordinal} of {day:%B %Y}; {day:%B} {day.day} {day:%Y}; "
            f"{month_abbr}. {day.day}, {day:%Y}; {day:%d-%b-%Y}; {day.year}年{day.month}月{day.day}日9時"
        )
        return f"{formatted}; {formatted.upper()}"

    days = [date(1985, 1, 1) + timedelta(n) for n in range(0, 365, 4)]
    texts = [format_variants(day) for day in days]
    pseudonymized = rewrite(spark, texts)
    for old, new in zip(texts, pseudonymized):
        assert new != old and new == format_variants(date.fromisoformat(new[:10]))
    assert rewrite(spark, pseudonymized, inverse=True) == texts
    assert len(set(rewrite(spark, ["Sept. 7, 1985", "Sep. 7, 1985"]))) == 1


def test_ipv6_addresses_preserve_format_and_round_trip(spark):
    addresses = [
        "2001:db8::8a2e:370:7334",
        "2001:db8::1",
        "2001:0DB8:85A3:0000:0000:8A2E:0370:7334",
    ]
    pseudonymized = rewrite(spark, addresses)
    for old, new in zip(addresses, pseudonymized):
        assert IPv6Address(new) != IPv6Address(old)
        assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", old)
    assert rewrite(spark, pseudonymized, inverse=True) == addresses
    assert rewrite(spark, ["2020:12:30:45 std::abs"]) == ["2020:12:30:45 std::abs"]


def test_abbreviated_month_dates_preserve_format_and_match_iso_dates(spark):
    days = [date(1985, month, 17) for month in range(1, 13) if month != 5]
    for text in rewrite(spark, [f"{day}; {day:%d %b %Y}" for day in days]):
        iso_date, abbreviated_date = text.split("; ")
        assert date.fromisoformat(iso_date) not in days
        assert datetime.fromisoformat(iso_date) == datetime.strptime(
            abbreviated_date, "%d %b %Y"
        )


def test_near_misses_edge_cases_and_empty_input_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, PII_NEAR_MISSES),
        (21, "7" * 100_000),
        (22, "a." * 50_000 + "@"),
    ]
    result_df = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    assert_same_rows(result_df, [(*row, []) for row in rows])
    assert rewrite(spark, []) == []


def test_pseudonymizes_values_at_end_of_very_long_text(spark):
    text = " ".join(VALUES)
    short_output, long_output = rewrite(spark, [text, f"{LONG_TEXT} {text}"])
    assert long_output == f"{LONG_TEXT} {short_output}"
    assert not any(value in short_output for value in VALUES)


@pytest.mark.parametrize("operator", [pseudonymize, replace_personal_data])
def test_query_plans_do_not_leak_key_or_digest(spark, capsys, operator):
    pseudonymized_df = operator(documents(spark, [(1, " ".join(VALUES))]), KEY)
    (row,) = pseudonymized_df.collect()
    assert not any(value in row["text"] for value in VALUES)
    for mode in ("extended", "formatted", "codegen"):
        pseudonymized_df.explain(mode)
    explain_output = capsys.readouterr().out
    assert "sha2(" in explain_output
    assert (
        KEY not in explain_output
        and sha256(KEY.encode()).hexdigest() not in explain_output
    )


def test_missing_key_warns_or_raises(spark):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_CONF):
        get_pseudonym_key(spark, trial_key=KEY)
    with pytest.raises(ValueError, match=PSEUDONYM_KEY_CONF):
        get_pseudonym_key(spark)
    with pytest.raises(ValueError):
        rewrite(spark, ["text"], key="")

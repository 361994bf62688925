import ipaddress
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from starledger.llm.pseudonyms import pseudonymise_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import get_executed_plan

# The secret and all values are synthetic test data.
SECRET = "test secret"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "7000000000000005": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "social_security",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "+1 (123) 555-0147": "phone",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "25/12/1990": "date",
    "February 29, 2024": "date",
    "Jo.Doe7@mail.example.com": "email",
}
NON_PII_TEXT = "4111111111111112, 2023-02-29, 666-12-3456, 256.1.1.1, 1.2.3.4.5, DE00370400440532013000, version 2.0"


def replaced(spark, texts, secret=SECRET, reverse=False):
    return sorted(
        pseudonymise_documents(
            documents(spark, list(enumerate(texts))), secret, reverse
        ).collect()
    )


def layout(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_pseudonyms_preserve_format_and_are_consistent_across_formats(spark):
    rows = replaced(spark, [f"<{value}>." for value in PII_SAMPLES])
    assert [row.kinds for row in rows] == [
        [pii_type] for pii_type in PII_SAMPLES.values()
    ]
    masked = {value: row.text[1:-2] for value, row in zip(PII_SAMPLES, rows)}
    assert all(masked[value] != value for value in PII_SAMPLES)
    assert all(
        layout(masked[value]) == layout(value)
        for value in PII_SAMPLES
        if "February" not in value
    )
    assert masked["4111 1111 1111 1111"].replace(" ", "") == masked["4111111111111111"]
    assert re.sub(r"\D", "", masked["+1 (212) 555-0147"]) == "1" + masked[
        "212.555.0147"
    ].replace(".", "")
    assert datetime.fromisoformat(masked["2024-02-29"]) == datetime.strptime(
        masked["February 29, 2024"], "%B %d, %Y"
    )
    iban = masked["DE89370400440532013000"]
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1


def test_pseudonyms_are_valid_keyed_and_reversible(spark):
    rng = random.Random(1)
    cards = [
        card
        for _ in range(900)
        if passes_luhn(card := str(rng.randrange(4 * 10**15, 6 * 10**15)))
    ]
    addresses = [str(ipaddress.ip_address(rng.getrandbits(32))) for _ in range(100)]
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (0, 73_048, *rng.sample(range(73_049), 100))
    ]
    texts = [" ".join(values) for values in (cards, addresses, dates)] + [
        " and ".join(PII_SAMPLES)
    ]
    masked = [row.text for row in replaced(spark, texts)]
    assert all(map(passes_luhn, masked[0].split())) and not set(
        masked[0].split()
    ) & set(cards)
    assert len(set(map(ipaddress.ip_address, masked[1].split()))) == len(addresses)
    assert all(
        1900 <= date.fromisoformat(day).year <= 2099 for day in masked[2].split()
    )
    assert [row.text for row in replaced(spark, masked, reverse=True)] == texts
    assert not {row.text for row in replaced(spark, texts, "another secret")} & set(
        masked
    )


def test_day_first_dates_remain_valid_and_unambiguous(spark):
    dates = [
        date(year, 1, 1) + timedelta(n) for year in (1900, 2099) for n in range(365)
    ]
    day_first = [day for day in dates if day.day > 12]
    leap_days = [date(year, 2, 29) for year in range(1904, 2100, 4)]
    texts = [
        " ".join(f"{day:%d/%m/%Y}" for day in group) for group in (day_first, leap_days)
    ]
    texts.append("29/02/1900 31/04/2020 13/13/2020 32/01/2020")
    masked = [row.text for row in replaced(spark, texts)]
    masked_day_first, masked_leap_days = (
        [datetime.strptime(day, "%d/%m/%Y").date() for day in text.split()]
        for text in masked[:2]
    )
    assert (
        len(set(masked_day_first)) == len(day_first)
        and min(day.day for day in masked_day_first) > 12
        and masked_day_first != day_first
    )
    assert (
        sorted(masked_leap_days) == leap_days != masked_leap_days
        and masked[2] == texts[2]
    )
    assert [row.text for row in replaced(spark, masked, reverse=True)] == texts


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    rows = [(1, NON_PII_TEXT), (2, "digest ab4111111111111111cd7"), *EDGE_CASE_ROWS]
    result = pseudonymise_documents(documents(spark, rows), SECRET)
    assert Counter(row[:3] for row in result.collect()) == Counter(
        (*row, 0) for row in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert replaced(spark, []) == []
    with pytest.raises(ValueError):
        replaced(spark, [], secret="")

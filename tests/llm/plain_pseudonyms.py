"""Pure-Python reference implementation of pseudonymization for comma-separated values."""

import re
import struct
from datetime import date, timedelta
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits

from xxhash import xxh64_intdigest

MIN_DATE = date(1900, 1, 1)
SSN_AREA_NUMBERS = [f"{area:03}" for area in range(1, 900) if area != 666]
GROUPS = [f"{n:02}" for n in range(1, 100)]
SERIALS = [f"{n:04}" for n in range(1, 10_000)]
OCTETS = {
    size: [str(n) for n in range(256) if len(str(n)) == size] for size in (1, 2, 3)
}


def luhn_sum(number):
    reversed_digits = map(int, reversed(re.findall(r"\d", number)))
    return sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed_digits)
    )


def is_valid_card_number(number):
    return number[0] in "23456" and luhn_sum(number) % 10 == 0


def is_year(group):
    return len(group) == 4 and 1900 <= int(group) < 2100


def iban_remainder(iban):
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


class ReferencePseudonymizer:
    def __init__(self, key):
        self.secret = sha256(key.encode()).hexdigest()

    def rewrite(self, text):
        return ", ".join(map(self.field, text.split(", ")))

    def field(self, value):
        handlers = {
            r"\d{4}( \d{4}){4,}": self.groups,
            r"\d{13,19}|\d{4}(\D\d{4}){3}": self.card,
            r"\d{3}-\d\d-\d{4}": self.social_security,
            r"\d+(\.\d+){3}": self.address,
            r"\d{4}-\d\d-\d\d": self.day,
            r"\(\d{3}\) \d{3}-\d{4}": lambda value: self.symbols(
                "phone", value, 0, len(value)
            ),
            r"\S+@\S+": lambda value: self.symbols(
                "email", value, 0, value.rindex(".")
            ),
            r"DE\d{20}": self.account,
        }
        matching = (
            handler
            for pattern, handler in handlers.items()
            if re.fullmatch(pattern, value)
        )
        return next(matching, str)(value)

    def permute(self, pii_type, values, domains):
        """Apply 12 alternating Feistel rounds to the values' indices within their domains."""
        state = [domain.index(value) for value, domain in zip(values, domains)]
        radices = list(map(len, domains))
        for round_num in range(12):
            message = f"{self.secret}|{pii_type}|{round_num}|{radices}|{state[1 - round_num % 2 :: 2]}"
            seed = xxh64_intdigest(sha256(message.encode()).hexdigest().encode(), 42)
            for i in range(round_num % 2, len(state), 2):
                offset = xxh64_intdigest(struct.pack("<i", i), seed)
                state[i] = (state[i] + offset - (offset >> 63 << 64)) % radices[i]
        return [domain[index] for index, domain in zip(state, domains)]

    def symbols(self, pii_type, value, start, end):
        old = re.findall(r"\w", value[start:end])
        alphabets = (digits, ascii_lowercase, ascii_uppercase)
        new = iter(
            self.permute(
                pii_type, old, [chars for c in old for chars in alphabets if c in chars]
            )
        )
        return (
            value[:start]
            + re.sub(r"\w", lambda _: next(new), value[start:end])
            + value[end:]
        )

    def card(self, value):
        groups = re.findall(r"\d+", value)
        if all(map(is_year, groups)) or not (
            is_valid_card_number(value) or len("".join(groups)) == 16
        ):
            return value
        body = self.symbols("card", value, 1, len(value) - 1)[:-1]
        return next(
            body + d for d in digits if (luhn_sum(body + d) - luhn_sum(value)) % 10 == 0
        )

    def groups(self, value):
        groups = value.split()
        windows = {i: " ".join(groups[i : i + 4]) for i in range(len(groups) - 3)}
        valid_starts = [
            i
            for i in windows
            if is_valid_card_number(windows[i]) and not is_year(groups[i])
        ]
        replacements = {}
        for i in sorted(
            windows, key=lambda i: (i not in valid_starts, is_year(groups[i]))
        ):
            pseudonym = self.card(windows[i])
            if pseudonym != windows[i] and replacements.keys().isdisjoint(
                range(i, i + 4)
            ):
                replacements.update(enumerate(pseudonym.split(), i))
        for pos in {
            i + offset for i in valid_starts for offset in range(4)
        } - replacements.keys():
            if not is_year(groups[pos]):
                replacements[pos] = self.symbols("card", groups[pos], 0, 4)
        return " ".join(
            replacements.get(pos, group) for pos, group in enumerate(groups)
        )

    def social_security(self, value):
        area, group, serial = value.split("-")
        if area in SSN_AREA_NUMBERS and group in GROUPS and serial in SERIALS:
            fields = [area, serial, group]
            domains = [SSN_AREA_NUMBERS, SERIALS, GROUPS]
            area, serial, group = self.permute("ssn", fields, domains)
        return f"{area}-{group}-{serial}"

    def address(self, value):
        octets = value.split(".")
        if max(map(int, octets)) > 255:
            return value
        return ".".join(
            self.permute("ip", octets, [OCTETS[len(octet)] for octet in octets])
        )

    def day(self, value):
        try:
            day_offset = (date.fromisoformat(value) - MIN_DATE).days
            high, low = self.permute(
                "date", divmod(day_offset, 4297), [range(17), range(4297)]
            )
        except ValueError:
            return value
        return str(MIN_DATE + timedelta(high * 4297 + low))

    def account(self, value):
        if iban_remainder(value) != 1:
            return value
        bban = self.symbols("iban", value, 4, len(value))[4:]
        candidates = (
            f"{value[:2]}{check_digits:02}{bban}" for check_digits in range(2, 99)
        )
        return next(iban for iban in candidates if iban_remainder(iban) == 1)

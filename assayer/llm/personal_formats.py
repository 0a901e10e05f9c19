"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format's handler returns the value's kind and its pseudonym, or ``None`` if the value fails validation.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from assayer.llm.feistel import Permuter

Pseudonym = tuple[str, str] | None

_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_MONTHS = "January February March April May June July August September October November December".split()
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _pseudonymize_email(match: re.Match, permuter: Permuter) -> Pseudonym:
    """Pseudonymize all but the top-level domain. Addresses that differ only in ASCII case remain linkable."""
    prefix, _, tld = match[0].rpartition(".")
    chars = [char for char in prefix if char.isalnum()]
    permuted = _permute_chars(
        [char.lower() if char.isascii() else char for char in chars], permuter, "email"
    )
    cased = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(chars, permuted)
    )
    return "email", f"{_replace_alphanumerics(prefix, cased)}.{tld}"


def _pseudonymize_iban(match: re.Match, permuter: Permuter) -> Pseudonym:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"

    compact = match[0].replace(" ", "")
    country = compact[:2]
    if len(compact) < 15 or compact[2:4] != compute_check_digits(compact[4:]):
        return None
    account = _permute_chars(compact[4:], permuter, f"iban {country}")
    return "iban", _replace_alphanumerics(
        match[0], country + compute_check_digits(account) + account
    )


def _pseudonymize_card(match: re.Match, permuter: Permuter) -> Pseudonym:
    """Pseudonymize a card-like number, preserving its Luhn remainder and therefore whether it is a valid card."""
    digits = _extract_digits(match[0])
    remainder = _luhn_remainder(digits)
    payload = _permute_chars(digits[:-1], permuter, f"card {remainder}")
    check_digit = (remainder - _luhn_remainder(payload + "0")) % 10
    return "account" if remainder else "card", _replace_alphanumerics(
        match[0], f"{payload}{check_digit}"
    )


def _pseudonymize_ssn(match: re.Match, permuter: Permuter) -> Pseudonym:
    def is_valid_ssn(digits: str) -> bool:
        return not re.match(r"000|666|9|...00|.....0000", digits)

    digits = _extract_digits(match[0])
    if not is_valid_ssn(digits):
        return None
    while not is_valid_ssn(digits := _permute_chars(digits, permuter, "ssn")):
        continue
    return "ssn", _replace_alphanumerics(match[0], digits)


def _pseudonymize_phone(match: re.Match, permuter: Permuter) -> Pseudonym:
    """Pseudonymize all but the start of the country code. North American numbers stay linkable with or without +1."""
    digits = _extract_digits(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = 0 if match[0][0] != "+" else 1 if digits[0] == "1" else 2
    return "phone", _replace_alphanumerics(
        match[0],
        digits[:prefix_len] + _permute_chars(digits[prefix_len:], permuter, "phone"),
    )


def _pseudonymize_ip_address(match: re.Match, permuter: Permuter) -> Pseudonym:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    permuted = permuter.items(
        octets, [_OCTETS_BY_WIDTH[len(str(octet))] for octet in octets], "ip"
    )
    return "ip", ".".join(
        str(new).zfill(len(old)) for old, new in zip(raw_octets, permuted)
    )


def _make_date_pseudonymizer(
    template: str,
) -> Callable[[re.Match, Permuter], Pseudonym]:
    """Build a handler that permutes dates within 1900 to 2099, using the same mapping for every date format."""

    def pseudonymize_date(match: re.Match, permuter: Permuter) -> Pseudonym:
        month = (
            int(match["month"])
            if match["month"].isdigit()
            else _MONTHS.index(match["month"]) + 1
        )
        try:
            old = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            return None
        new = _FIRST_DAY + timedelta(
            permuter.number(
                (old - _FIRST_DAY).days, (_END_DAY - _FIRST_DAY).days, "date"
            )
        )
        return "date", template.format(
            year=new.year, month=new.month, day=new.day, name=_MONTHS[new.month - 1]
        )

    return pseudonymize_date


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_chars(chars: str | list[str], permuter: Permuter, tweak: str) -> str:
    return "".join(
        permuter.items(chars, [_get_alphabet(char) for char in chars], tweak)
    )


def _get_alphabet(char: str) -> str:
    """Return the character's ASCII class, or else all characters of its Unicode category in its 128-code-point range."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet
    nearby_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        other
        for other in nearby_chars
        if unicodedata.category(other) == unicodedata.category(char)
    )


def _replace_alphanumerics(template: str, chars: Iterable[str]) -> str:
    """Replace the letters and digits in ``template`` with ``chars``, preserving separators."""
    chars = iter(chars)
    return "".join(next(chars) if old.isalnum() else old for old in template)


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern so that it does not match inside a longer word or number."""
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{pattern})(?!\w|\.\d)", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS)})"

# Ordered by priority: when matches overlap, the first valid one takes precedence.
FORMATS = (
    (
        re.compile(
            r"(?<![\w.%+-])[\w.%+-]{1,128}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
        ),
        _pseudonymize_email,
    ),
    (
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    (
        _compile_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        ),
        _pseudonymize_phone,
    ),
    (
        _compile_number_pattern(
            r"\+[2-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){5,12}"
        ),
        _pseudonymize_phone,
    ),
    (
        _compile_number_pattern(
            r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    (_compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    (_compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address),
    (
        re.compile(rf"(?<![\w-]){_YEAR}-{_MONTH}-{_DAY}(?!-?\d)", re.ASCII),
        _make_date_pseudonymizer("{year}-{month:02d}-{day:02d}"),
    ),
    (
        _compile_number_pattern(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _make_date_pseudonymizer("{day:02d}.{month:02d}.{year}"),
    ),
    (
        _compile_number_pattern(rf"{_MONTH}/{_DAY}/{_YEAR}"),
        _make_date_pseudonymizer("{month:02d}/{day:02d}/{year}"),
    ),
    (
        _compile_number_pattern(rf"{_MONTH_NAME_PATTERN} {_DAY}, {_YEAR}"),
        _make_date_pseudonymizer("{name} {day}, {year}"),
    ),
    (
        _compile_number_pattern(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _make_date_pseudonymizer("{day} {name} {year}"),
    ),
)

"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that prove valid are replaced by others of the
same format.  The replacement is a keyed permutation of the format's values,
built from a Feistel network, so equal values get equal pseudonyms in every
document, different values stay different, and only the key leads back.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = date(1900, 1, 1)
DAYS = [FIRST_DAY + timedelta(n) for n in range((date(2100, 1, 1) - FIRST_DAY).days)]
# Up to the 12th of a month and later, apart: what can only be read day first then stays so.
DAYS_BY_HALF = [d for d in DAYS if d.day <= 12], [d for d in DAYS if d.day > 12]
# Places of year, month and day by separator where the year stands last; the first order that gives a date holds.
DATE_ORDERS = {".": [(2, 1, 0)], "/": [(2, 0, 1), (2, 1, 0)], "-": [(2, 0, 1), (2, 1, 0)]}
# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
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
    }.items()
    for country in countries.split()
}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

FORMATS = re.compile(
    r"""
    (?P<email>[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})
  | (?<=[:=])\s{0,4}["']?(?P<secret>(?=[a-z]*\d)[0-9a-f]{32,128}|(?=[A-Z]*\d)[0-9A-F]{32,128})\b
  | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<date>(?<![\d.-])(?:\d{4}(?P<mark>[/-])\d{2}(?P=mark)\d{2}|\d{1,2}(?P<sign>[./-])\d{1,2}(?P=sign)\d{4})(?![\d-]))
  | (?P<phone>(?<!\d)(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)
             |(?<!\d)\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\d)
             |(?<![\d.-])\d{3}(?P<dot>[.-])\d{3}(?P=dot)\d{4}(?![\d-]))
  | (?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5}))(?!\d))
  | (?P<address>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d))
    """,
    re.VERBOSE,
)
# Everything but an e-mail address has a digit.
MAY_HOLD = re.compile(r"[\d@]")


class Permutation:
    """A keyed permutation of ``range(size)`` that leaves no value in place."""

    def __init__(self, key: bytes, label: str, size: int):
        self.key, self.label, self.size = key, label.encode(), size
        self.half = ((size - 1).bit_length() + 1) // 2
        self.step = 1 + self._round(ROUNDS, size) % (size - 1) if size > 1 else 0

    def _round(self, i: int, value: int) -> int:
        data = b"%d,%d,%s" % (i, value, self.label)
        return int.from_bytes(blake2b(data, key=self.key, digest_size=64).digest(), "big")

    def _walk(self, value: int, rounds: range) -> int:
        """Feistel rounds, repeated until the result is in range; the reverse order of rounds is the inverse."""
        forward, mask = rounds.step > 0, (1 << self.half) - 1
        while True:
            left, right = value >> self.half, value & mask
            for i in rounds:
                if forward:
                    left, right = right, left ^ (self._round(i, right) & mask)
                else:
                    left, right = right ^ (self._round(i, left) & mask), left
            value = left << self.half | right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        # A shift between a permutation and its inverse has no fixed point.
        there = self._walk(value, range(ROUNDS))
        return self._walk((there + self.step) % self.size, range(ROUNDS - 1, -1, -1))


def permute_characters(key: bytes, label: str, value: str) -> str:
    """Replace ASCII letters and digits by others of their kind; all else stays."""
    kinds = [next((a for a in ALPHABETS if c in a), None) for c in value]
    number, size = 0, 1
    for c, kind in zip(value, kinds, strict=True):
        if kind:
            number, size = number * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return value
    shape = "".join("-" if k is None else str(len(k)) for k in kinds if k)
    number, out = Permutation(key, f"{label}/{shape}", size)(number), []
    for c, kind in zip(reversed(value), reversed(kinds), strict=True):
        if kind:
            number, at = divmod(number, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out))


def _refill(value: str, characters: str) -> str:
    """Put new letters and digits in the places of the old ones."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in value)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


def _card(key: bytes, value: str) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = permute_characters(key, "card", digits[:-1])
    return _refill(value, new + luhn_digit(new))


def account_number(value: str) -> str:
    """What was found as an account number, without groups beyond its country's length."""
    ends = [i for i, c in enumerate(value, 1) if c != " "]
    end = ends[min(IBAN_LENGTHS.get(value[:2], len(ends)), len(ends)) - 1]
    return value[:end] if value[end : end + 1] == " " else value


def _iban(key: bytes, value: str) -> str | None:
    plain = value.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    new = permute_characters(key, f"iban/{plain[:2]}", plain[4:])
    return _refill(value, plain[:2] + iban_check(plain[:2], new) + new)


def _date(key: bytes, value: str) -> str | None:
    mark = next(c for c in value if not c.isdigit())
    fields = value.split(mark)
    for order in [(0, 1, 2)] if len(fields[0]) == 4 else DATE_ORDERS[mark]:
        try:
            day = date(*(int(fields[i]) for i in order))
            break
        except ValueError:
            continue
    else:
        return None
    if not DAYS[0] <= day <= DAYS[-1]:
        return None
    late = day.day > 12
    days = DAYS_BY_HALF[late]
    day = days[Permutation(key, f"date/{late:d}", len(days))(bisect_left(days, day))]
    padded = all(len(f) > 1 for f in fields)
    for i, part in zip(order, (day.year, day.month, day.day), strict=True):
        fields[i] = f"{part:02d}" if padded else str(part)
    return mark.join(fields)


def _phone(key: bytes, value: str) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 8 <= len(digits) <= 15:
        return None
    # The last ten digits, so that a number is the same with and without its country code.
    new = digits[:-10] + permute_characters(key, "phone", digits[-10:])
    return _refill(value, new)


def _social(key: bytes, value: str) -> str | None:
    area, group, serial = value.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    return permute_characters(key, "social", value)


def _address(key: bytes, value: str) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    new = Permutation(key, "address", 2**32)(int.from_bytes(bytes(parts), "big"))
    return ".".join(map(str, new.to_bytes(4, "big")))


def _email(key: bytes, value: str) -> str:
    # The last label of the host stays, so that the address keeps its form.
    name, dot, top = value.rpartition(".")
    return permute_characters(key, "email", name) + dot + top


def _secret(key: bytes, value: str) -> str:
    digits = ALPHABETS[0] + ("abcdef" if value == value.lower() else "ABCDEF")
    new = Permutation(key, "secret", 16 ** len(value))(int(value, 16))
    return "".join(digits[int(c, 16)] for c in f"{new:0{len(value)}x}")


REPLACE = {
    "email": _email,
    "secret": _secret,
    "iban": _iban,
    "date": _date,
    "phone": _phone,
    "social": _social,
    "card": _card,
    "address": _address,
}


def pseudonym(key: bytes, kind: str, value: str) -> str | None:
    """The pseudonym of a value found as ``kind``; None if it isn't valid."""
    return REPLACE[kind](key, value)


def pseudonymize(key: bytes, text: str, replace: Callable = pseudonym) -> tuple[str, list[str]]:
    """Replace the personal data of a text; also return the kinds of what was replaced.

    Where a find proves invalid, the search goes on inside it.
    """
    found: list[str] = []
    if not MAY_HOLD.search(text):
        return text, found
    parts, done, at = [], 0, 0
    while match := FORMATS.search(text, at):
        kind = next(k for k in REPLACE if match[k] is not None)
        start, value = match.start(kind), match[kind]
        if kind == "iban":
            value = account_number(value)
        new, at = replace(key, kind, value), start + 1
        if new is not None:
            found.append(kind)
            parts += text[done:start], new
            done = at = start + len(value)
    return "".join([*parts, text[done:]]), found


def _replace_texts(key: bytes):
    schema = pa.schema([("text", pa.string()), ("replaced", pa.list_(pa.string()))])

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = lru_cache(maxsize=65_536)(pseudonym)
        for column in texts:
            out = [(None, []) if t is None else pseudonymize(key, t, known) for t in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([x[i] for x in out], f.type) for i, f in enumerate(schema)], fields=list(schema)
            )

    return run


def replace_personal_data(docs: DataFrame, text_col: str = "text", key: str | None = None) -> DataFrame:
    """Replace personal data in ``text_col`` by pseudonyms of the same format.

    E-mail and IP addresses, phone numbers, card numbers with a right check
    digit, IBANs, US social security numbers, full dates and assigned hex
    secrets are replaced; numbers that fail their check stay.  Dates with
    slashes or hyphens and the year at the end are read month first, or else
    day first.  All columns are
    returned, then ``replaced``, the kinds of what was replaced in order of
    appearance (a column of that name gives way).  Null texts stay null.

    ``key`` makes pseudonyms equal across runs.  Without one a random key
    holds for this run only.
    """
    secret = blake2b((key or secrets.token_hex(32)).encode(), digest_size=32).digest()
    # Called nondeterministic so that a query which uses the result twice searches the texts once.
    replace = F.arrow_udf(_replace_texts(secret), "text string, replaced array<string>").asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "replaced")]
    done = docs.select(*kept, replace(F.col(f"`{text_col}`")).alias(text_col))
    columns = [F.col(f"`{text_col}`.text").alias(text_col) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "replaced"]
    return done.select(*columns, F.col(f"`{text_col}`.replaced").alias("replaced"))

"""Replace personal data with keyed pseudonyms of the same format.

Card numbers, bank accounts, phone numbers, social security numbers, network
addresses, dates and mail addresses are found by pattern and validated (check
digits, number ranges, calendar).  Each is permuted within the values its format allows by a Feistel
network under a secret key: a card number becomes another valid card number, a date
another date.  Equal values become equal pseudonyms in every document, different values
stay different, and whoever holds the key can reverse them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: What may hold personal data.  Each kind starts at a boundary and is bounded
#: in length, so scanning stays linear in the text.
KINDS = {
    "mail": r"(?<![\w.%+-])(?P<mail>[A-Za-z0-9][\w.%+-]{0,63})@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "iban": r"(?<![\w.])(?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)",
    "day": r"""(?<![\w.:/-])(?P<day>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})
               (?![\w/-]|[.][0-9])""",
    "ip": r"(?<![\w.])(?P<ip>[0-9]{1,3}(?:[.][0-9]{1,3}){3})(?!\w|[.][0-9])",
    "ssn": r"(?<![\w.-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    # Before cards, as a phone number and the number after it have as many digits as a card.
    "phone": r"""(?<![\w.])(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}
                 |(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?![\w-])""",
    "card": r"(?<![\w.+-])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![\w-])",
}
ALONE = {kind: re.compile(pattern, re.VERBOSE | re.ASCII) for kind, pattern in KINDS.items()}
PATTERN = re.compile("|".join(KINDS.values()), re.VERBOSE | re.ASCII)

#: How cards are printed.  A part of a longer row of numbers is a card only if
#: grouped so, or else any table of small numbers would hold some.
CARD_GROUPS = re.compile(r"[0-9]{4,}(?:[ -][0-9]{3,})*")

#: Digits of most cards, and characters of an account number by country.  Where other
#: numbers follow a value, these lengths say where it ends.
CARD_DIGITS = 16
IBAN_LENGTHS = dict(re.findall("([A-Z]{2})([0-9]{2})", """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22
    GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19
    MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"""))

#: Long stretches in which nothing can match, as every kind has a digit or an
#: at sign; what is near one (a mail name before, a mail domain after) is kept.
BEFORE, AFTER = 80, 600
CALM = re.compile(r"[^0-9@]{%d,}" % (BEFORE + AFTER))


class Permutation:
    """Keyed permutations of short sequences of digits, each with its own radix."""

    def __init__(self, key: bytes, kind: str) -> None:
        self.hash = blake2b(key=key[:64], person=kind.encode()[:16], digest_size=16)

    def _value(self, step: int, radices: Sequence[int], half: Sequence[int]) -> int:
        h = self.hash.copy()
        h.update(repr((step, tuple(radices), tuple(half))).encode())
        return int.from_bytes(h.digest(), "big")

    def _shift(self, half: list[int], radices: Sequence[int], by: int, sign: int) -> list[int]:
        total = 1
        for r in radices:
            total *= r
        n = 0
        for d, r in zip(half, radices):
            n = n * r + d
        n = (n + sign * by) % total
        out = []
        for r in reversed(radices):
            n, d = divmod(n, r)
            out.append(d)
        return out[::-1]

    def once(self, digits: Sequence[int], radices: Sequence[int], back: bool = False) -> list[int]:
        cut = (len(digits) + 1) // 2
        halves = [list(digits[:cut]), list(digits[cut:])]
        parts = [radices[:cut], radices[cut:]]
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            i = step % 2
            by = self._value(step, radices, halves[1 - i])
            halves[i] = self._shift(halves[i], parts[i], by, -1 if back else 1)
        return halves[0] + halves[1]

    def within(self, digits: Sequence[int], radices: Sequence[int], allowed: Callable[[list[int]], bool], back: bool = False) -> list[int]:
        """Permute again until the result is allowed; this permutes the allowed values among themselves."""
        digits = self.once(digits, radices, back)
        while not allowed(digits):
            digits = self.once(digits, radices, back)
        return digits


def luhn_digit(digits: Sequence[int]) -> int:
    """The check digit that card numbers carry after ``digits``."""
    doubled = [d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def iban_check(text: str) -> int:
    """The number of an account modulo 97; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(text: str, digits: Sequence[int], start: int = 0) -> str:
    """``text`` with its digits from the ``start``-th on replaced in order, all else kept."""
    new = iter(digits)
    seen = -1
    out = []
    for c in text:
        seen += c.isdigit()
        out.append(str(next(new)) if c.isdigit() and seen >= start else c)
    return "".join(out)


def _usual(kind: str, text: str) -> bool:
    """Whether a candidate has the length that values of its kind usually have."""
    if kind == "card":
        return sum(c.isdigit() for c in text) == CARD_DIGITS
    return kind == "iban" and IBAN_LENGTHS.get(text[:2]) == str(len(text.replace(" ", "")))


class Pseudonyms:
    """Finds personal data in texts and replaces it; ``back`` reverses that under the same key.

    A pseudonym depends on the key and the value alone, neither on how the value is written nor on what
    stands beside it.  So where a value of unusual length stands in one row with other numbers, the way back may
    take a longer or shorter number for it.
    """

    def __init__(self, key: bytes, back: bool = False) -> None:
        if not key:
            raise ValueError("a secret key is needed")
        self.back = back
        self.by_kind = {k: Permutation(key, k) for k in ("mail", "iban", "day", "ip", "ssn", "card", "phone")}

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many of each kind."""
        counts: dict[str, int] = {}

        out = []
        done = start = failed = 0
        for end, resume in [*(m.span() for m in CALM.finditer(text)), (len(text), 0)]:
            # The text up to a calm stretch, and a little more on either side.
            until = min(len(text), end + AFTER)
            if end > start:
                at = max(done, start - BEFORE)
                while match := PATTERN.search(text, at, until):
                    if found := self._valid(match, match.start() < failed):
                        kind, new, at = found
                        counts[kind] = counts.get(kind, 0) + 1
                        out += text[done : match.start()], new
                        done = at
                    else:
                        # What failed as a whole may still hold a value further on.
                        failed = failed if match.start() < failed else match.end()
                        at = match.start() + 1
            start = resume
        return "".join([*out, text[done:]]), counts

    def _valid(self, match: re.Match, within_failed: bool) -> tuple[str, str, int] | None:
        """Kind, pseudonym and end of the value at the start of ``match``.

        Ends at the usual length are tried first, then the longest candidate and its
        shorter ends at spaces, then the other kinds.
        """
        kinds = list(KINDS)
        for kind in kinds[kinds.index(match.lastgroup):]:
            first = kind == match.lastgroup
            here = match if first else ALONE[kind].match(match.string, match.start(), match.endpos)
            if not here:
                continue
            found = here[kind]
            ends = [len(found), *(i for i in reversed(range(len(found))) if found[i] == " ")]
            for end in sorted(ends, key=lambda e: not _usual(kind, found[:e])):
                whole = first and end == len(found) and not within_failed
                if kind == "card" and not whole and not CARD_GROUPS.fullmatch(found[:end]):
                    continue
                new = getattr(self, f"_{kind}")(found[:end], self.by_kind[kind])
                if new is not None:
                    return kind, new + here[0][len(found):], here.end() - len(found) + end
        return None

    def _mail(self, text: str, permute: Permutation) -> str:
        """Letters stay letters and digits digits; the provider's domain is kept."""
        kinds = [("0", 10) if c.isdigit() else ("a", 26) if c.islower() else ("A", 26) for c in text if c.isalnum()]
        old = [ord(c) - ord(k[0]) for c, k in zip((c for c in text if c.isalnum()), kinds)]
        new = iter(permute.once(old, [r for _, r in kinds], self.back))
        bases = iter(kinds)
        return "".join(chr(ord(next(bases)[0]) + next(new)) if c.isalnum() else c for c in text)

    def _iban(self, text: str, permute: Permutation) -> str | None:
        """The account's digits change, and with them the check digits; country and bank letters stay."""
        plain = text.replace(" ", "")
        old = [int(c) for c in plain[4:] if c.isdigit()]
        if not 15 <= len(plain) <= 34 or iban_check(plain) != 1 or not old:
            return None
        body = _refill(plain[4:], permute.once(old, [10] * len(old), self.back))
        new = iter(f"{plain[:2]}{98 - iban_check(f'{plain[:2]}00{body}'):02d}{body}")
        return "".join(c if c == " " else next(new) for c in text)

    def _day(self, text: str, permute: Permutation) -> str | None:
        """Any day from 1900 to 2099, written the same way; a day-month order that can only be read one way is read so.

        Days after the 12th of a month stay after it, so the order can be told from the pseudonym as well.
        """
        a, b, c = (int(x) for x in re.split(r"[-./]", text))
        year_first = len(re.split(r"[-./]", text)[0]) == 4
        month_first = "/" in text and not year_first and a <= 12
        try:
            day = date(a, b, c) if year_first else date(c, a, b) if month_first else date(c, b, a)
        except ValueError:
            return None
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None

        late = lambda digits: date.fromordinal(digits[0] * 300 + digits[1] + FIRST_DAY).day > 12
        old = divmod(day.toordinal() - FIRST_DAY, 300)
        allowed = lambda x: x[0] * 300 + x[1] <= LAST_DAY - FIRST_DAY and late(x) == late(old)
        new = permute.within(old, [244, 300], allowed, self.back)
        d = date.fromordinal(new[0] * 300 + new[1] + FIRST_DAY)
        if year_first:
            return f"{d.year}{text[4]}{d.month:02d}{text[4]}{d.day:02d}"
        sep = "/" if "/" in text else "."
        parts = (d.month, d.day) if month_first else (d.day, d.month)
        return f"{parts[0]:02d}{sep}{parts[1]:02d}{sep}{d.year}"

    def _ip(self, text: str, permute: Permutation) -> str | None:
        """Any address but those that every machine shares (0 and 127)."""
        old = [int(x) for x in text.split(".")]
        allowed = lambda x: x[0] not in (0, 127)
        if max(old) > 255 or not allowed(old) or text != ".".join(map(str, old)):
            return None
        return ".".join(map(str, permute.within(old, [256] * 4, allowed, self.back)))

    def _ssn(self, text: str, permute: Permutation) -> str | None:
        def allowed(d: list[int]) -> bool:
            area = d[0] * 100 + d[1] * 10 + d[2]
            return area not in (0, 666) and area < 900 and any(d[3:5]) and any(d[5:])

        old = [int(c) for c in text if c.isdigit()]
        return _refill(text, permute.within(old, [10] * 9, allowed, self.back)) if allowed(old) else None

    def _card(self, text: str, permute: Permutation) -> str | None:
        """The first digit, which names the kind of card, stays; the check digit follows the rest."""
        old = [int(c) for c in text if c.isdigit()]
        valid = lambda x: 13 <= len(x) <= 19 and luhn_digit(x[:-1]) == x[-1] and len(set(x)) > 1
        if not valid(old):
            return None
        written = lambda digits: [old[0], *digits, luhn_digit([old[0], *digits])]
        return _refill(text, written(permute.within(old[1:-1], [10] * (len(old) - 2), lambda x: valid(written(x)), self.back)))

    def _phone(self, text: str, permute: Permutation) -> str | None:
        """The last ten digits change, however they are grouped; a country code before them stays."""
        old = [int(c) for c in text if c.isdigit()]
        if not 7 <= len(old) <= 15:
            return None
        start = max(0, len(old) - 10)
        return _refill(text, permute.once(old[start:], [10] * (len(old) - start), self.back), start)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None, back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; a null text stays null, all other columns stay as they are.

    ``count_col`` adds a map from kind to the number of values replaced; it
    replaces a column of that name.
    """
    secret = key.encode()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(secret, back)
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            found = [(None, {}) if t is None else names.replace(t) for t in batch.column(at).to_pylist()]
            columns = [pa.array([t for t, _ in found], pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            fields = list(batch.schema.names)
            if count_col:
                columns.append(pa.array([list(n.items()) for _, n in found], pa.map_(pa.string(), pa.int32())))
                fields.append(count_col)
            yield pa.RecordBatch.from_arrays(columns, fields)

    rows = docs.withColumn(text_col, F.col(text_col).cast("string"))
    schema = rows.schema
    if count_col:
        rows = rows.drop(count_col)
        schema = rows.withColumn(count_col, F.lit(None).cast("map<string,int>")).schema
    return rows.mapInArrow(replace, schema)

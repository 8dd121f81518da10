"""Finding personal data by expanding anchors: at-signs, digits, schemes and identifier cues."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from vectag.llm.common import map_arrow, slices

# Kinds in the order in which spans are listed. The first four are matched by fixed patterns;
# the last two exist only where an anchor names them.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Strings that open a web address, and words that announce a secret or an account number.
SCHEMES = ("http://", "https://", "ftp://", "www.")
CUES = ("account", "api_key", "api-key", "apikey", "bic", "iban", "passport", "password", "passwd",
        "secret", "ssn", "swift", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"[^\x00-\x20\"'<>\\^`{|}]+")
# A cue may be a quoted key, as in JSON.
_NAMED = r"(?:\s?(?i:number|no\.?|id))?[\"']?"
_VALUE = re.compile(_NAMED + r"\s?[:=]\s?[\"']?([A-Za-z0-9_+/=-]{8,})")

# Account numbers may also follow their cue after a space alone, and be written in groups.
NUMBER_CUES = ("account", "iban", "passport", "ssn")
MOST_DIGITS = 30
_AFTER_CUE = _NAMED + r"(?:\s?[:=]\s?|\s)[\"']?"
_NUMBER = re.compile(_AFTER_CUE + r"([0-9](?:[\x20-]?[0-9]){7,})(?![A-Za-z0-9])")
_IBAN = re.compile(_AFTER_CUE + r"([A-Za-z]{2}[0-9]{2}(?:[\x20-]?[A-Za-z0-9]){11,30})")

# Characters of an IBAN by country; elsewhere any length from 15 to 34 may be right.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK", 26: "IS TR",
    27: "FR GR IT MC SM", 28: "AL AZ CY HU LB PL", 29: "BR", 31: "MT",
}.items() for country in countries.split()}


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_end(text: str, start: int, stop: int) -> int | None:
    """Where the IBAN ends that begins at ``start`` and reaches to ``stop`` at most, if it is valid.

    It has its country's length, ends with a word and leaves 1 when divided by 97.
    """
    places = [i for i in range(start, stop) if text[i] not in " -"]
    known = IBAN_SIZES.get(text[start:start + 2].upper())
    for size in [known] if known else range(len(places), 14, -1):
        if size <= len(places) and not text[places[size - 1] + 1:places[size - 1] + 2].isalnum():
            code = "".join(text[i] for i in places[:size])
            if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return places[size - 1] + 1
    return None


def announced(cue: str, text: str, start: int) -> tuple[int, int] | None:
    """The span of the secret or number that ``cue`` announces, which ends before ``start``."""
    if cue == "iban" and (m := _IBAN.match(text, start)) and (end := iban_end(text, *m.span(1))):
        return m.start(1), end
    spans = []
    if cue in NUMBER_CUES and (m := _NUMBER.match(text, start)):
        if sum(map(str.isdigit, m[1])) <= MOST_DIGITS:
            spans.append(m.span(1))
    # Any other value must hold a digit, or it is likely an ordinary word.
    if (m := _VALUE.match(text, start)) and any(map(str.isdigit, m[1])):
        spans.append(m.span(1))
    return max(spans, default=None)


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    for kind, words in (("url", SCHEMES), ("account", CUES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``, in code points, by kind and start.

    One automaton pass finds the anchors. From each, the parser of its kind looks for the
    boundaries and then validates what lies between them. Spans of a kind never overlap: the
    leftmost is read as far as it goes, and a span that fails validation is dropped whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read
    last_digit = -2
    # Anchors count in any case. The dotted capital I is the one letter that lower() makes longer.
    for end, (anchor, length) in _anchors().iter(text.replace("\u0130", "i").lower()):
        start = end + 1 - length
        if anchor == "digit":
            run_start, last_digit = start != last_digit + 1, start
            if start >= done["ip"] and run_start and (m := _IP.match(text, start)):
                done["ip"] = m.end()
                parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
                if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                    found["ip"].append(m.span())
            if start >= done["card"] and (m := _CARD.match(text, start)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
        elif anchor == "email":
            first = start
            while first > done["email"] and text[first - 1] in _LOCAL:
                first -= 1
            if first < start and (m := _DOMAIN.match(text, start + 1)):
                done["email"] = m.end()
                found["email"].append((first, m.end()))
        elif anchor == "phone":
            if start >= done["phone"] and (m := _PHONE.match(text, start)):
                done["phone"] = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "url":
            if start >= done["url"] and (m := _URL.match(text, end + 1)):
                stop = start + len(text[start:m.end()].rstrip(".,;:!?)]*#$%&"))
                if stop > end + 1 and "." in text[start + 4:stop]:
                    done["url"] = stop
                    found["url"].append((start, stop))
        elif start >= done["account"] and (span := announced(text[start:end + 1].lower(), text, end + 1)):
            done["account"] = span[1]
            found["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "")
            kinds = [kind for kind, _, _ in spans]
            listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
            n_base = sum(kind in BASE_KINDS for kind in kinds)
            rows.append([*map(kinds.count, KINDS),
                         sha256(",".join(listed[:n_base]).encode()).hexdigest(), ",".join(listed)])
        columns = [pa.array(c) for c in zip(*rows)]
        names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, web addresses and announced secrets.

    Reads doc_id and text. Returns one row per input row: doc_id, one count per kind (n_email,
    n_ip, n_card, n_phone, n_url, n_account), base_sha256 (digest of the spans of the first four
    kinds) and spans ("kind:start:end", comma-joined, by kind and start). Null and empty texts
    have no spans. Texts are read whole, one after the other, with no data moved between tasks.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_arrow(docs.select("doc_id", "text"), _find,
                     f"doc_id {id_type}, {counts}, base_sha256 string, spans string")

"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail and IP addresses, payment cards and international phone numbers are
reported wherever their form is right, whatever stands around them. Account
numbers, phone numbers without a country code and social security numbers look
like other numbers, so they also need a score of at least ``REPORTED``.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import slices
from lakeload.sources.tables import read_table

#: Kinds that their form alone confirms; all others need the score ``REPORTED`` too.
CERTAIN = ("email", "ip", "card", "phone")
REPORTED = 0.5
#: Characters before and after a span in which its context words count.
BEFORE, AFTER = 48, 16
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.,/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![\w/-])")
SOCIAL_SECURITY = re.compile(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")
DATE = re.compile(r"(?:19|20)[0-9]{2}[ .-][01]?[0-9][ .-][0-3]?[0-9](?![0-9])|[0-3]?[0-9][ .-][01]?[0-9][ .-](?:19|20)[0-9]{2}(?![0-9])")

#: Characters of an account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}

IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for country, n in IBAN_LENGTHS.items()}

#: Score of a confirmed span on its own, words that raise it and words that lower it.
CONTEXT = {
    "email": (0.9, "mail email e-mail contact write kontakt correo courriel", "example"),
    "ip": (0.6, "ip address host server client login adresse dirección", "version release build section chapter"),
    "card": (0.7, "card credit visa mastercard payment karte kreditkarte carte tarjeta", "order invoice tracking serial isbn"),
    "phone": (0.8, "tel phone call mobile cell fax whatsapp telefon handy téléphone teléfono", "order invoice tracking serial"),
    "iban": (0.8, "iban account bank transfer konto compte cuenta", "serial"),
    "local_phone": (0.2, "tel phone call mobile cell fax whatsapp telefon handy téléphone teléfono", "order invoice tracking serial isbn version"),
    "social_security": (0.4, "ssn social security taxpayer", "order invoice tracking serial part"),
}
RAISES = {kind: frozenset(more.split()) for kind, (_, more, _) in CONTEXT.items()}
LOWERS = {kind: frozenset(less.split()) for kind, (_, _, less) in CONTEXT.items()}
STEP = 0.4
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others (every second one from the right counts double)."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, letters read as 10 to 35 and its first four characters put last, leaves 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @: the characters before it that can stand in a local part, and a domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _small_parts(address: str) -> bool:
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def ips(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in IP.finditer(text) if _small_parts(m[0]))


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length, with or without single spaces, that pass the checksum."""
    for m in IBAN.finditer(text):
        rest = IBAN_REST[m[0][:2]].match(text, m.end()) if m[0][:2] in IBAN_REST else None
        if rest and mod97(text[m.start():rest.end()].replace(" ", "")):
            yield m.start(), rest.end()


def local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in LOCAL_PHONE.finditer(text) if not DATE.match(m[0]))


def social_security_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in SOCIAL_SECURITY.finditer(text))


#: What finds the confirmed spans of each kind, in the order in which kinds are reported.
FINDERS = {"email": emails, "ip": ips, "card": cards, "phone": phones, "iban": accounts,
           "local_phone": local_phones, "social_security": social_security_numbers}


def context_score(kind: str, text: str, start: int, end: int) -> float:
    """The kind's own score, raised or lowered by the words around the span; always from 0 to 1."""
    around = {w.lower() for part in (text[max(0, start - BEFORE):start], text[end:end + AFTER]) for w in WORD.findall(part)}
    score = CONTEXT[kind][0] + STEP * bool(around & RAISES[kind]) - STEP * bool(around & LOWERS[kind])
    return round(min(1.0, max(0.0, score)), 2)


def personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span to report, by kind and start, in code points, the end exclusive.

    A scored span inside one of an earlier kind is left out.
    """
    found: list[tuple[str, int, int, float]] = []
    for kind, spans in FINDERS.items() if text else ():
        new = [(kind, start, end, context_score(kind, text, start, end)) for start, end in spans(text)]
        if kind not in CERTAIN and new:
            held = sorted(x[1:3] for x in found)
            starts, reach = [a for a, _ in held], list(accumulate((b for _, b in held), max))
            inside = lambda start, end: (i := bisect_right(starts, start)) and reach[i - 1] >= end
            new = [x for x in new if x[3] >= REPORTED and not inside(*x[1:3])]
        found += new
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, score) of every row of ``docs``.

    Whole texts are searched, however long. A null or empty text has no spans;
    repeated rows each give a row; a null doc_id stays null. Columns other
    than doc_id and text are not read, so their names can't clash.
    """
    names = ("kind", "start", "end", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for part in slices(batches):
            found = [[dict(zip(names, s, strict=True)) for s in personal_data(t)] for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``documents``: spans of the certain kinds counted and as a digest, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(span_list(certain), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))

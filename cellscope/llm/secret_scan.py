"""Credentials in texts, found by known forms and by the entropy of their characters.

Known forms are patterns. Beyond them, any long unbroken string is a candidate: a
window slides over it while the counts of its characters are updated one by one,
and where their Shannon entropy is as high as chance would make it for the
string's character class, the string looks random and is reported. An allow-list
suppresses strings that are random by nature but no secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes, narrowest first, with the entropy in bits that a window must reach: 95% of random windows of the class do.
CLASSES = ((re.compile(r"[0-9]+"), 2.64), (re.compile(r"[0-9a-fA-F-]+"), 3.04),
           (re.compile(r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), 3.54), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.78))
_SEPARATORS = re.compile(r"[/_=+-]+")
_PART = r"(?:[A-Za-z]+|[A-Za-z]{3,}[0-9]{1,4}|v?[0-9]{1,8})"
#: Words and short numbers, also joined to compounds, identifiers, dates or paths; and UUIDs.
ALLOWED = re.compile(rf"[/_=+-]*(?:{_PART}(?:[/_=+-]+{_PART})*[/_=+-]*)?|[a-z]+[0-9]{{1,6}}|[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def has_random_window(text: str, least: float, window: int = WINDOW) -> bool:
    """Whether any ``window`` characters in a row have an entropy of ``least`` bits or more."""
    counts: dict[str, int] = {}
    total = 0.0  # of n * log2(n) over the counts; the entropy is log2(window) - total / window
    for at, char in enumerate(text):
        n = counts.get(char, 0)
        total += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0)
        counts[char] = n + 1
        if at >= window:
            old = text[at - window]
            n = counts[old]
            total += ((n - 1) * log2(n - 1) if n > 1 else 0) - n * log2(n)
            counts[old] = n - 1
        if at >= window - 1 and log2(window) - total / window >= least - 1e-9:
            return True
    return False


def looks_random(text: str) -> bool:
    """Whether a string, or a part of it between separators, has a window as random as its own class allows.

    Parts count by themselves, as a prefix such as ``key-`` widens the class of the whole.
    """
    for part in dict.fromkeys((text, *_SEPARATORS.split(text))):
        if len(part) >= WINDOW and has_random_window(part, next(bits for chars, bits in CLASSES if chars.fullmatch(part))):
            return True
    return False


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every finding, by start and then kind; positions count characters."""
    found = [("hex", *x.span()) for x in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *x.span()) for x in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *x.span()) for x in _ASSIGN.finditer(text) if len(x[2]) >= 6]
    known = sorted((start, end) for _, start, end in found)
    at = 0
    for x in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] <= x.start():
            at += 1
        if at < len(known) and known[at][0] < x.end() or ALLOWED.fullmatch(x[0]):
            continue
        if looks_random(x[0]):
            found.append(("entropy", *x.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "spans"])


def scan_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row of ``docs``.

    Kinds: ``assign`` (a named value such as ``password = ...``), ``access`` (a
    cloud access key id), ``hex`` (24 or more hexadecimal digits) and ``entropy`` (a
    random-looking string that none of the others touches). Null and empty texts
    have no span. Rows repeating an id are scanned each.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_scan, f"id long, spans {SPANS}").withColumnRenamed("id", id_col)

"""Personal data by anchor expansion.

An Aho-Corasick automaton runs over each text once and stops at anchors:
at-signs, digits, address schemes and account cues.  At an anchor a local
parser expands to the boundaries of the mail address, network address, card,
phone or account number and validates it.  Text without anchors costs one
pass of the automaton.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import filled, id_and_text

#: Kinds of the base rules, then those that cues add.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NUMBER_REGION = re.compile(r"[0-9+(). -]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
LOGIN = re.compile(r"([^\s/:@]++:[^\s/@]++)@[A-Za-z0-9]")
SPANS_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def _digits(s: str) -> str:
    return "".join(c for c in s if c.isdigit())


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban_valid(account: str) -> bool:
    s = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in (("@", "at"), ("IBAN", "iban"), ("Iban", "iban"), ("iban", "iban"), ("://", "scheme")):
        automaton.add_word(word, kind)
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.make_automaton()
    return automaton


def _numbers(text: str, start: int, stop: int) -> Iterator[tuple[str, int, int]]:
    for m in IP.finditer(text, start, stop):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text, start, stop):
        if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text, start, stop):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as in ``KINDS``, then start."""
    found = []
    numbers_end = mail_from = login_end = 0
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= numbers_end:
                start = last - (last > 0 and text[last - 1] == "+")
                numbers_end = NUMBER_REGION.match(text, start).end()
                found += _numbers(text, start, numbers_end)
        elif anchor == "at":
            start = mail_from + len(text[mail_from:last].rstrip(LOCAL_CHARS))
            mail_from = last + 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                found.append(("email", start, m.end()))
                mail_from = m.end()
        elif anchor == "iban":
            for end in _account_ends(m := IBAN.match(text, last + 1)):
                if _iban_valid(text[m.start(1):end]):
                    found.append(("iban", m.start(1), end))
                    break
        elif last >= login_end and (m := LOGIN.match(text, last + 1)):
            found.append(("login", *m.span(1)))
            login_end = m.end()
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _account_ends(m: re.Match | None) -> Iterator[int]:
    """Ends to try for an account number, longest first: words after it may look like its last groups."""
    if m:
        yield from (e for e in range(m.end(1), m.start(1) + 14, -1) if m.string[e - 1] != " ")


def _spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its spans of personal data.

    Null and empty texts have no spans; repeated rows give repeated rows; an
    empty table gives an empty result; extra columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_spans_of, SPANS_SCHEMA)


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, spans in zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist()):
            every = [(s["kind"], s["start"], s["end"]) for s in spans]
            base = [s for s in every if s[0] in BASE_KINDS]
            rows.append({"doc_id": i, **{f"n_{k}": sum(s[0] == k for s in base) for k in BASE_KINDS},
                         "base_sha256": hashlib.sha256(spans_text(base).encode()).hexdigest(),
                         "spans": spans_text(every)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS),
                 ("base_sha256", pa.string()), ("spans", pa.string())]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text, one row per document."""
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return personal_data(docs).mapInArrow(_report, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in the text replaced by placeholders and the length brought up to date.

    A null text stays null.
    """
    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(redact)

    changed = docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted(filled(F.col(text_col)))))
    return changed.withColumn(length_col, F.length(text_col).cast("long")) if length_col in docs.columns else changed

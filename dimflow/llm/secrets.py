"""Credentials in texts, by known shapes and by compression novelty.

Three shapes are always reported: assignments to a credential name, cloud
access keys and long hexadecimal strings. Beyond them, a string that stands
close to a sensitive word is measured against what surrounds it: zstandard,
primed with the neighbouring text and a dictionary of common identifiers,
shrinks names and repeated code to a few bytes but leaves a random key at its
full length. Strings that do not shrink are reported as ``novel``, unless they read
like names: slugs, paths, identifiers and UUIDs.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import read_table

#: Kinds of findings, in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A string worth measuring: one run of the characters that keys are written in, with base64 padding.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

_WORDS = ("key", "apikey", "secret", "token", "password", "passwd", "passphrase", "credential", "credentials", "auth",
          "authorization", "bearer", "private", "signature")
_LOWER, _TITLE, _UPPER = ("|".join(map(form, _WORDS)) for form in (str.lower, str.title, str.upper))

#: A sensitive word, also as a part of an identifier: ``signing_key``, ``accessKey``, ``API_KEY_2``, but not ``monkey``.
SENSITIVE = re.compile(rf"\b(?i:{_LOWER})\b|(?<![A-Za-z])(?:{_LOWER})(?![a-z])|(?:{_TITLE})(?![a-z])|(?<![A-Z])(?:{_UPPER})(?![A-Za-z])", re.A)

#: Identifiers and fragments that surround credentials without being any.
IDENTIFIERS = """access account address algorithm application async attribute authorization bearer boolean bucket
callback certificate client config configuration connection const container content context controller credential
database default definition delete description destination dictionary directory document encoding endpoint
environment exception export expression false function getElementById handler header identifier implements import
index instance integer interface internal iterator length library localhost manager message metadata method module
namespace object operation option package parameter password path pattern private process production property
protected protocol provider public queue reference register repository request resource response result return
schema secret select sequence server service session settings signature source static status storage string
struct subscription template timestamp token transaction true undefined update username validation value variable
version virtual window workspace 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ""".encode()

#: Characters before a string in which a sensitive word counts, and around it that prime the compressor.
NEAR, AROUND = 48, 1024

#: Characters that are measured at once. In longer strings the compressor gains from a small alphabet alone.
PIECE = 40

#: Share of its own length that a string must still take when compressed.
NOVEL_AT = 0.9

#: Letters that read like a word: one case throughout or a capital first. In names they make up most of the string.
WORDLIKE = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])")
NAMED_AT = 0.45

#: No word has as many consonants in a row, and few names more groups of digits; random keys are full of both.
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]{5}", re.I)
NUMBERS = 2

#: Generated record numbers are no credentials, however random they are.
UUID = re.compile(r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}", re.I)

Span = tuple[str, int, int, float]


def novelty(candidate: str, surroundings: str, identifiers: bytes = IDENTIFIERS) -> float:
    """Compressed bytes that a string adds to its surroundings, piece by piece, per byte of the string."""
    known = zstandard.ZstdCompressionDict(identifiers + surroundings.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False).compress
    data = candidate.encode()
    n = -(-len(data) // PIECE)
    pieces = [data[len(data) * i // n:len(data) * (i + 1) // n] for i in range(n)]
    return (sum(len(pack(piece)) for piece in pieces) - n * len(pack(b""))) / len(data)


def is_name(candidate: str) -> bool:
    """True for slugs, paths, identifiers and UUIDs: strings made of words, which short compressed pieces can't tell from keys."""
    words = [w for w in WORDLIKE.findall(candidate) if 0.2 <= sum(c in "aeiouyAEIOUY" for c in w) / len(w) <= 0.7]
    readable = len(re.findall(r"\d+", candidate)) <= NUMBERS and not any(map(CONSONANTS.search, words))
    return readable and sum(map(len, words)) >= NAMED_AT * len(candidate) or UUID.fullmatch(candidate) is not None


def find_spans(text: str | None) -> list[Span]:
    """(kind, start, end, novelty) of every finding in a text, by start and kind; novelty of known shapes is 1.0."""
    text = text or ""
    found = [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text)]
    known = sorted((a, b) for _, a, b, _ in found)
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
        if mixed and SENSITIVE.search(text, max(0, a - NEAR), a) and not any(x <= a and b <= y for x, y in known) and not is_name(m[0]):
            share = novelty(m[0], text[max(0, a - AROUND):a] + text[b:b + AROUND])
            if share >= NOVEL_AT:
                found.append(("novel", a, b, share))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """Findings in a text column: ``array<struct<kind, start, end, novelty>>``.

    Places count Unicode characters, ends are exclusive. NULL and empty texts
    have none.
    """
    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, novelty: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    return find(text)


def redact(text: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every finding replaced by ``mask``; other texts stay as they are, NULL included."""
    def clean(text: str | None) -> str | None:
        spans, out, at = find_spans(text), [], 0
        for _, a, b, _ in spans:
            if a >= at:
                out += [text[at:a], mask]
            at = max(at, b)
        return "".join([*out, text[at:]]) if spans else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return cleaned(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in every document: counts by kind, all places, and a digest of the known shapes' places."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    return (read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
            .select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                    F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans")))

"""Find credentials in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds the keywords that every credential starts with.
Only there is a regular expression tried, anchored at the keyword.  Long
hexadecimal strings have no keyword in the text itself, so a second automaton
looks for 32 hexadecimal digits in a row in a copy of the text that only tells
digits from other characters.  Token formats that embed a checksum are reported
only if it is right.

Kinds: ``assign`` (a named value of eight characters or more), ``access``
(access key ids), ``hex`` (32 or more lower-case hexadecimal digits), ``github``
and ``npm`` (tokens that end in the CRC-32 of their random part, in base 62).

Defined cases: NULL or empty texts hold no secret; offsets count code points;
repeated rows give repeated results; extra columns are ignored or, in
:func:`redact`, kept.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.text_columns import for_each
from yardline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
HEX_DIGITS = 32

# kind -> keywords in lower case, the pattern that starts at a keyword, and the
# group whose length decides with the least length that counts
PATTERNS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        1, 8),
    "access": (("akia",), re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
               re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36),
    "npm": (("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36),
}
CHECKED = ("github", "npm")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# every byte as "0" if it is a lower-case hexadecimal digit, else as a blank
DIGIT_MAP = bytes(0x30 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def has_valid_checksum(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before them."""
    rest, digits = zlib.crc32(token[:-6].encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return token[-6:] == digits


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    names, digits = ahocorasick.Automaton(), ahocorasick.Automaton()
    for kind, (keywords, *_) in PATTERNS.items():
        for word in keywords:
            names.add_word(word, (kind, len(word)))
    digits.add_word("0" * HEX_DIGITS, HEX_DIGITS)
    names.make_automaton()
    digits.make_automaton()
    return names, digits


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of all secrets, by start, then by the order of ``KINDS``."""
    if not text:
        return []
    names, digits = _automata()
    # one character per code point, and only ASCII letters change their case
    plain = text.encode("ascii", "replace")
    found, reached = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in names.iter(plain.lower().decode("ascii")):
        start = last + 1 - length
        if start < reached[kind]:
            continue
        _, pattern, group, least = PATTERNS[kind]
        if match := pattern.match(text, start):
            reached[kind] = match.end()
            if len(match[group]) >= least and (kind not in CHECKED or has_valid_checksum(match[1])):
                found.append((kind, start, match.end()))
    shape = plain.translate(DIGIT_MAP).decode("ascii")
    for last, length in digits.iter(shape):
        start = last + 1 - length
        if start >= reached["hex"]:
            stop = shape.find(" ", last)
            reached["hex"] = stop = len(shape) if stop < 0 else stop
            found.append(("hex", start, stop))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret of column ``text`` replaced by ``mask``.

    Spans that overlap are masked together.  Other texts stay as they are, NULL too.
    """
    def masked(x: str | None) -> str | None:
        out, at = [], 0
        for _, start, stop in find_secrets(x):
            if start >= at:
                out += [x[at:start], mask]
            at = max(at, stop)
        return "".join(out) + x[at:] if out else x

    return documents.withColumn(text, for_each(masked, text, "string"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])),
                        ",")


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest and all spans.

    ``base_sha256`` is the digest of the spans of the first three kinds, written
    ``kind:start:stop`` with commas between; ``spans`` lists every span so.
    """
    found = documents.select("doc_id", for_each(find_secrets, "text", SPANS).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text of the ``documents`` table."""
    return scan_documents(read_table(spark, folder, "documents"))

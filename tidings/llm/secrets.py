"""Secrets in text, confirmed by their structure.

Patterns find assigned values, access ids and long hexadecimal strings.  Other
candidates only look like noise, so they are decoded from base64 or hex and
reported when the bytes have the structure of a key or a signed token: nested
lengths that add up exactly, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, free_name

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "key")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
MASK = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.[\w-]+\.[\w-]*", re.A)
PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:(?!-----)[\s\S])+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
#: Where a key may start: not inside a word, except after an escaped line break or tab.
BASE64_KEY = re.compile(r"(?:(?<![\w+/=-])|(?<=\\[nrt]))(?:M[A-Za-z0-9+/]|b3BlbnNzaC1rZXk)[A-Za-z0-9+/]{30,}={0,2}", re.A)
HEX_KEY = re.compile(r"(?:(?<![0-9A-Za-z])|(?<=\\[nrt]))30(?:[0-9a-fA-F]{2}){30,}(?![0-9A-Za-z])")
#: Inside a PEM block: where one quoted string ends and the next begins, escaped white space, and header lines.
JOINED = re.compile(r"""(?:\\+[nr])*["'][\s+,.\\]*["']""")
ESCAPED_BREAK = re.compile(r"\\+(?:[nrt]|u000[ad]|\s)", re.I)
HEADER_LINE = re.compile(r"^[^\n:]*:.*$", re.M)
#: Object identifiers of password-based encryption (PKCS #5 and #12) start with one of these.
ENCRYPTION_IDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

#: What a text must contain for any pattern above to match it (for a linear-time search over whole columns).
HINT = (r"(?i:passw(or)?d|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|eyJ[\w-]+\.|PRIVATE KEY-----"
        r"|M[A-Za-z0-9+/]{31}|b3BlbnNzaC1rZXk|30[0-9a-fA-F]{60}")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER elements, or None unless their lengths fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key.

    That is an OpenSSH key, or a DER sequence that starts with a small version
    number or, for an encrypted key, with the way it was encrypted.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        method = _elements(inner[0][1])
        return bool(method and inner[1][1]) and method[0][0] == 0x06 and method[0][1].startswith(ENCRYPTION_IDS)
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or len(inner[0][1]) != 1 or inner[0][1][0] > 3:
        return False
    return inner[1][0] in (0x02, 0x04) or inner[1][0] == 0x30 and inner[2][0] == 0x04


def _decoded(text: str) -> bytes:
    text = re.sub(r"\s+", "", text).rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _is_pem_key(body: str) -> bool:
    """Whether the lines between the marks of a PEM block hold a private key, also when they stand in a quoted string."""
    body = ESCAPED_BREAK.sub("\n", JOINED.sub("\n", body)).replace("\\/", "/")
    data = _decoded(HEADER_LINE.sub("", body))
    if re.search(r"Proc-Type:\s*4,\s*ENCRYPTED", body):  # nothing but whole cipher blocks can be seen of such a key
        return len(data) >= 32 and len(data) % 8 == 0
    return is_private_key(data)


def _is_token_header(text: str) -> bool:
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in one text, by start and then by kind; end is exclusive."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _is_token_header(m[1])]
    keys = [m.span() for m in PEM.finditer(text) if _is_pem_key(m[1])]
    keys += [m.span() for m in BASE64_KEY.finditer(text) if is_private_key(_decoded(m[0]))]
    keys += [m.span() for m in HEX_KEY.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    last = 0
    for start, end in sorted(keys):
        if start >= last:  # the body of a block already reported is not a second key
            spans.append(("key", start, end))
            last = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) per text, in code points; empty for a null text or one without secrets."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(texts[i].as_py())] if hint else []
                 for i, hint in enumerate(hinted)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[secret]``; overlapping spans give one mask."""
    empty = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        mask = F.when((span["start"] >= done["at"]) | (done["at"] == 0), F.lit(MASK)).otherwise("")
        return F.struct(F.concat(done["out"], gap, mask).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, empty, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their secrets masked; ``n_chars``, where it exists, follows the new text."""
    name = free_name(docs, "secret_spans")
    found = docs.withColumn(name, secret_spans(F.col("text")))
    changed = F.size(name) > 0
    out = found.withColumn("text", masked(F.col("text"), F.col(name)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.drop(name)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every stored document: counts per kind, all spans, and a digest of the pattern matches."""
    found = documents(spark, tables_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(of("signed_token", "key")).cast("long").alias("n_confirmed"))

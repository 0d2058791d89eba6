"""Private keys as they stand in files, in JSON and in source code."""

import base64
import json

import pytest

from tidings.llm import secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def pem(kind, data, headers=""):
    text = base64.b64encode(data).decode()
    lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
    return f"-----BEGIN {kind}-----\n{headers}{lines}\n-----END {kind}-----"


# Keys made up for the test: the structure is right, the numbers mean nothing.
PLAIN = der(0x30, b"\x02\x01\x00", *[der(0x02, b"\x11" * 40)] * 8)
METHOD = der(0x30, der(0x06, bytes.fromhex("2a864886f70d01050d")), der(0x30, b"\x05\x00"))
ENCRYPTED = der(0x30, METHOD, der(0x04, b"\x5a" * 160))
HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
BLOCKS = [pem("RSA PRIVATE KEY", PLAIN), pem("ENCRYPTED PRIVATE KEY", ENCRYPTED), pem("RSA PRIVATE KEY", b"\x5a" * 160, HEADERS)]


@pytest.mark.parametrize("block", BLOCKS)
@pytest.mark.parametrize("write", [
    str, lambda b: json.dumps(b)[1:-1], lambda b: json.dumps(json.dumps(b))[3:-3], lambda b: b.replace("\n", "\r\n"),
    lambda b: b.replace("\n", '\\n" +\n    "'), lambda b: json.dumps(b)[1:-1].replace("/", "\\/")])
def test_keys_are_found_whole_however_their_lines_are_written(block, write):
    text = write(block)
    found = [s for s in secrets.find_spans(f'{{"k": "{text}"}}') if s[0] == "key"]
    assert found == [("key", 7, 7 + len(text))]


def test_key_after_an_escaped_line_break_and_things_that_are_no_keys():
    line = base64.b64encode(ENCRYPTED).decode()
    assert secrets.find_spans(f"one\\n{line}\\ntwo") == [("key", 5, 5 + len(line))]
    digest = der(0x30, der(0x30, der(0x06, bytes.fromhex("608648016503040201")), b"\x05\x00"), der(0x04, b"\x5a" * 32))
    assert not secrets.is_private_key(digest)
    assert secrets.find_spans("-----BEGIN PRIVATE KEY-----\\nyour key here\\n-----END PRIVATE KEY-----") == []

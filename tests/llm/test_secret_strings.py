"""Secrets against plain regular expressions, and random keys against names. All credentials are made up."""

import random
import re
import string

from chanmart.llm.secret_scan import Novelty, find_secrets, known_secrets, novel_strings

PICK = random.Random(6)
PATTERNS = [
    (0, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    (1, r"AKIA[A-Z0-9]+", 20),
    (2, r"[0-9a-f]+", 24),
]


def key(letters, length):
    return "".join(PICK.choices(letters, k=length))


def test_known_forms_agree_with_plain_patterns():
    pieces = ["password", "Token", "api_key", "APIKEY", '"', " ", ":", "=", "AKIA", "0123456789abcdef" * 2, "QWERTYUIOP1234567890", "é", "x", "secret=abcde", "secret=abcdef"]
    for _ in range(3000):
        text = "".join(PICK.choices(pieces, k=PICK.randint(0, 12)))
        wanted = [(m.start(), kind, m.end()) for kind, pattern, least in PATTERNS for m in re.finditer(pattern, text) if len(m[m.re.groups]) >= least]
        assert known_secrets(text) == sorted(wanted), text


def test_random_keys_are_found_and_names_are_not():
    novelty = Novelty()
    for letters in (string.ascii_letters, string.ascii_letters + string.digits + "+/"):
        for length in (16, 24, 40, 200):
            value = key(letters, length)
            for text in (f"our secret is {value} since May", f"{value} is the signing key"):
                at = text.index(value)
                assert novel_strings(text, [], novelty) == [(at, 3, at + length)]
                assert novel_strings(text, [(at + 3, 2, at + 9)], novelty) == []
    for name in ("getUserAccessTokenFromServer", "documentStorageAccountName", "resource_owner_password_v2", "Datenschutzgrundverordnung", "1234567812345678 token"):
        assert novel_strings(f"the value {name} is used with a key", [], novelty) == [], name


def test_odd_rows(spark):
    long = "word " * 300_000 + f"token: {key(string.ascii_letters, 20)}"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (None, "password=hunter22", "x")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.spans) for r in found) == [(0, 1, "assign:0:17"), (1, 0, ""), (2, 0, "")] + [(3, 1, f"assign:{len(long) - 27}:{len(long)}")] * 2
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0

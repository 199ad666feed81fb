"""Credential scans against plain matching and on small pieces of code and configuration.  All secrets here are made up."""

from __future__ import annotations

import random
import re

import pytest
from odd_texts import SCHEMA, odd_rows

from tracklens.llm import credentials

SECRET = "q7RtZ-19xLm"


@pytest.mark.parametrize("text", [
    f'db_pwd = "{SECRET}"',
    f"DbCredential dbCredential = '{SECRET}';",
    f'{{"user": "ann", "private_key": "{SECRET}"}}',
    f'settings["accessKey"] = "{SECRET}"',
    f'auth_pass: str = "{SECRET}"',
    f"<passphrase>{SECRET}</passphrase>",
    f'client.setPassphrase("{SECRET}")',
    f'#define SIGNING_KEY "{SECRET}"',
    f"[mail]\nsmtp_pwd={SECRET}\nport=25",
    f"pwd: {SECRET}  # of the mail server",
    f'K = "{SECRET}"\nother = K\nconnect(user="ann", pwd=other)',
    f"export K='{SECRET}'\nDB_PWD=${{K}}\n",
])
def test_literals_of_telling_names_are_found(text):
    spans = credentials.secret_spans(text)[1]
    assert [text[a:b] for kind, a, b in spans if kind == 3] == [SECRET]


@pytest.mark.parametrize("text", [
    "It isn't a secret, but patience: it wins. 'Pass' is a word, and so is \"key\".",
    'pwd_hint = "first-Pet-2009"', 'public_key_path = "/etc/keys/a1b2.pem"', 'pwd = "${DB_PWD}"', 'pwd = "your-pwd-here1"',
    f'colour = "{SECRET}"', "pwd == other", 'pwd = ""', "pwd =", "=", '"', "the auth = (", "passphrase: none\n",
])
def test_other_texts_are_left_alone(text):
    assert credentials.secret_spans(text) == ([], [])


def test_pattern_spans_equal_plain_matching():
    rng = random.Random(4)
    pieces = ["password", "TOKEN", "api_key", "ſecret", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH2345", "0123abcdef", "é", "x", "-", "tok"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        want = [(0, m.start(), m.end()) for m in assign.finditer(folded) if len(m[2]) >= 6]
        want += [(1, m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(2, m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        base, spans = credentials.secret_spans(text)
        assert base == sorted(want, key=lambda s: (s[1], s[0])) and set(base) <= set(spans)


def test_every_row_is_scanned(spark):
    more = [(200, f'é token = "{SECRET}"', "en", "", ""), (201, "word " * 50_000 + f"db_pwd = '{SECRET}'", "en", "", "")]
    docs = spark.createDataFrame([*odd_rows(), *more], SCHEMA)
    rows = credentials.scan_credentials(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in [*odd_rows(), *more])
    found = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in rows if r.spans}
    assert found == {200: ([("assign", 2, 22)], [("assign", 2, 22)]), 201: ([], [("literal", 250_010, 250_021)])}
    assert credentials.scan_credentials(docs.where("false")).count() == 0

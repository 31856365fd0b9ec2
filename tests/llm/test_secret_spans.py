"""Secret spans. All credentials here are made up for the tests."""

import re

import pytest

from tablewright.llm.secret_spans import secrets, with_secrets

KEY = "q7Rz!m2Kx#9vLw"  # made up

FOUND = {
    'db_pwd = "{}"': "db_pwd",
    "const privateKey: string = '{}';": "privateKey",
    '{{"credentials": "{}"}}': "credentials",
    "auth_passphrase: {}\n": "auth_passphrase",
    "<signing-key>{}</signing-key>": "signing-key",
    'os.environ["STORAGE_KEY"] = "{}"': "STORAGE_KEY",
    'X = "{}"\ny = X\nclient.pwd = y': "client.pwd",
    'A="{}"\nexport MASTER_KEY=${{A}}': "MASTER_KEY",
    'pwd = "" + "{}"': "pwd",
    'a = "{}"\na = a + a\nb = a\ntitle = b\nkey.secret = b + b': "key.secret",
}
CLEAN = [
    'pwd_file = "{}"', 'title = "{}"', 'pwd = lookup("{}")', 'pwd = "<your-pwd>"', 'pwd = "xxxxxxxx"', 'pwd = "${{PWD}}"',
    "The secrets: remembering names", "auth: see below", "pwd == '{}'", "",
]


@pytest.mark.parametrize("form", FOUND)
def test_named_literals(form):
    text = "é text\n" + form.format(KEY)
    (span,) = secrets(text)
    assert span[0] == "literal" and text[span[1] : span[2]] == KEY and span[3] == FOUND[form] and span[4] >= 0.5


@pytest.mark.parametrize("form", CLEAN)
def test_harmless_literals(form):
    assert secrets(form.format(KEY)) == []


def test_spans(spark):
    # Made-up tokens in the usual forms, beside text that only resembles them.
    hexed, access = "0123456789abcdef01234567", "AKIA" + "Z9" * 8
    texts = [
        f'TOKEN = "{hexed}" and {access}', "Password:secret1 secret:abcde token= a", f'é api_key="abc"; x{hexed[:-1]}', None, "",
        "word " * 50_000 + f"secret = {hexed}", 'paſsword = "abcdefgh"', f'token = "{KEY}"', "a" * 300_000, 'a="' * 100_000, "x = x + x\n" * 50_000,
    ]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string, spans int")
    rows = with_secrets(docs).collect()
    found = [[(s.kind, s.start, s.end) for s in r.spans] for r in sorted(rows, key=lambda r: r.doc_id)]
    assert found[0] == found[11] == [("assign", 0, 33), ("hex", 9, 33), ("access", 39, 59)]
    assert found[1] == [("assign", 0, 16)]
    assert found[2:5] == [[], [], []]
    assert found[5] == [("assign", 250_000, 250_033), ("hex", 250_009, 250_033)]
    assert found[6] == []
    assert found[7] == [("literal", 9, 9 + len(KEY))]
    assert found[8] == [("hex", 0, 300_000)]
    assert found[9] == found[10] == []
    assert with_secrets(docs.limit(0)).count() == 0


def test_patterns_equal_plain_search(spark, data_dir):
    """Every hit of the documented patterns is reported, and nothing else of these kinds."""
    plain = {
        "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    hits = 0
    for row in with_secrets(docs).collect():
        text = texts[row.doc_id]
        want = {(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if len(m[1]) >= least[k]}
        assert {(s.kind, s.start, s.end) for s in row.spans if s.kind != "literal"} == want
        hits += len(want)
    assert hits

"""Secret spans against the plain patterns; all credentials here are made up for the tests."""

import hashlib
import re
import time

from episcope.llm.secret_scan import find_secrets, mask_secrets, secrets_report

TEXTS = [
    "PassWord = 'hunter2x' and token:abc", "api_key=\"A+/=_.-9\" apikey:  zzzzzz", "AKIA" + "A1" * 8, "AKIAAKIA12",
    "deadbeef" * 3 + " " + "0" * 23, "é token=ABCDEF 😀 secret:123456", "paſſword=abcdefgh tokeN=abcdefgh", None, "",
    "no secrets: only prose, = signs", "secret=secret=abcdef", "token = '" + "a" * 5000 + "'",
]


def plain(text):
    """The fixed patterns, applied as they read."""
    text, out = text or "", []
    names = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in n) for n in
                     ("password", "passwd", "secret", "token")) + "|[Aa][Pp][Ii]_?[Kk][Ee][Yy]"
    for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [("assign", *m.span())] * (len(m[2]) >= 6)
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_fixed_patterns(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets int")
    for row in secrets_report(docs).collect():
        spans = plain(TEXTS[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert {*joined.split(",")} - {""} <= {*row.spans.split(",")}
    assert secrets_report(docs.limit(0)).count() == 0


def test_constants_reach_sensitive_names():
    text = 'DB = "kq83-Zx7!pLw"\nshown = "kq84-Zx7!pLw"\nsettings = {"db_password": DB}'
    assert [text[a:b] for kind, a, b, _ in find_secrets(text)] == ["kq83-Zx7!pLw"]
    assert find_secrets('password = "changeme please"') != [] and find_secrets("pwd: your name here") == []


def test_unquoted_values_of_settings_are_literals():
    # Made-up settings and credentials.
    text = "DB_PWD=Xk29fLq8Zt7Rm3\nhost=db1\nauth_key: Zk8dQ27vLm\nmy_pwd = base\nbase = Rq7wPz31Kd\nlog_pwd = read_setting(name)\n"
    assert [text[a:b] for _, a, b, _ in find_secrets(text)] == ["Xk29fLq8Zt7Rm3", "Zk8dQ27vLm", "Rq7wPz31Kd"]


def test_long_names_blanks_and_literals():
    # Made-up credentials.
    value = "".join(hashlib.sha256(bytes([i])).hexdigest()[:20].upper() for i in range(80))
    key = f"-----BEGIN PRIVATE KEY-----\\n{value}\\n-----END PRIVATE KEY-----\\n"
    for before, literal, after in [('auth_key = "', value, '"'), ("auth_key = ", value + "+/", "\n"), ("auth_key: ", "K" + value, ""),
                                   ('{"private_key": "', key, '"}'), ("n" * 90 + "_pwd = ", "Xk29fLq8Zt7Rm3", ""),
                                   ("auth_key" + " " * 30 + "=" + "\t" * 30, "Zk8dQ27vLm", ""),
                                   ('note = "' + "word " * 200 + "DB_PWD=", "Xk29fLq8Zt7Rm3", ' end"')]:
        text = before + literal + after
        assert [text[a:b] for _, a, b, _ in find_secrets(text)] == [literal]


def test_syntax_of_sources_and_settings():
    # Made-up credentials.
    value = "Xk29fLq8Zt7Rm3"
    for text in [f'db_pwd: str = "{value}"', f'var dbPwd string = "{value}"', f'db_pwd = """{value}"""', f'const char *db_pwd = "{value}";',
                 f'<add key="DbPwd" value="{value}"/>', f'{{"name": "DB_PWD", "value": "{value}"}}', f"- name: DB_PWD\n  value: {value}\n",
                 f'K = "{value}"\ndb_pwd = K', f'db_pwd = K\nK = "{value}"', f"it's an odd line: DB_PWD={value}\n", f"$db_pwd => '{value}',"]:
        assert [text[a:b] for _, a, b, _ in find_secrets(text)] == [value], text
    for text, parts in [('DB_PWD="Xk29f\'Lq8Zt7Rm3"', ["Xk29f'Lq8Zt7Rm3"]), ("DB_PWD=p@ss!Xk29fLq8", ["p@ss!Xk29fLq8"]),
                        ('BASE = "Xk29fLq8" + "Zt7Rm3Qa"\ndb_pwd = BASE', ["Xk29fLq8", "Zt7Rm3Qa"]),
                        ('db_pwd = (\n"Xk29fLq8"\n"Zt7Rm3Qa")', ["Xk29fLq8"]), ("the secret of the house: Alexander1234", []), ('shown = "Xk29fLq8Zt7Rm3"', [])]:
        assert [text[a:b] for _, a, b, _ in find_secrets(text)] == parts, text


def test_lexing_is_linear():
    for part in ('"', "'", '"""', "a.b-", "x = ", 'k = "', "key: '", "\\", "`a", '"a" + '):
        began = time.process_time()
        find_secrets("db_pwd = 1 " + part * (200_000 // len(part)))
        assert time.process_time() - began < 20, part


def test_masking_keeps_columns_and_other_text(spark):
    docs = spark.createDataFrame([(1, "a secret:123456 b", 17, "x"), (2, None, None, "y"), (3, "plain", 5, "z")],
                                 "doc_id long, text string, n_chars long, extra string")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()} == {
        1: ("a [secret] b", 12), 2: (None, None), 3: ("plain", 5)}

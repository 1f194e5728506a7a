"""Credentials found by rules and by learned formats.  All credentials here are made up for the test."""

import random
import re
import string

from rxkit.llm.credentials import FormatAutomaton, find_credentials

rng = random.Random(8)


def key(n: int, letters: str = "0123456789abcdef") -> str:
    return "".join(rng.choices(letters, k=n))


def ordinary(n: int) -> str:
    def word() -> str:
        return "".join(rng.choices(["the", "an", "ing", "er", "con", "tion", "st", "re", "de", "ou", "ly"], k=4))

    kinds = [word, word, word().title, lambda: f"www.{word()}.com", lambda: f"20{key(2, '012')}-{key(2, '01')}-{key(2, '012')}"]
    return " ".join(rng.choice([*kinds, lambda: key(rng.randint(8, 16), string.digits)])() for _ in range(n))


def test_rules_equal_plain_matching(text_docs):
    texts = [None, "", "no secrets", f"é PASSWORD = '{key(9)}' and ſecret=abcdefghij", "token: short token=abcdefgh"]
    texts += [f"AKIA{key(16, string.ascii_uppercase)} AKIASHORT {key(31)} {key(40)}", "api_key=" + "x" * 50_000]
    texts += [f'漢字 "apikey": "{key(32)}", token = token = {key(12)}', texts[3]]
    patterns = {
        "assign": """([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    least = {"assign": 8, "access": 16, "hex": 32}

    def expected(text):
        found = []
        for at, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text or ""):
                if len(m[2] if kind == "assign" else m[0]) >= least[kind]:
                    found.append((m.start(), at, kind, m.end()))
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    rows = find_credentials(text_docs(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.secrets if not s.learned] == expected(row.text)
    assert find_credentials(text_docs([])).count() == 0


def test_formats_find_credentials_that_no_rule_knows(spark, text_docs):
    labelled = spark.createDataFrame([("service", f"sk_{key(24, string.ascii_letters)}") for _ in range(300)], "kind string, value string")
    hidden = {1000 + i: f"sk_{key(24, string.ascii_letters)}" if i % 2 else key(28) for i in range(12)}
    rows = [(i, f"{ordinary(30)} token = {key(40)} {ordinary(5)}") for i in range(100)]
    rows += [(500 + i, ordinary(40)) for i in range(300)]
    rows += [(i, f"{ordinary(9)} {secret} {ordinary(9)}") for i, secret in hidden.items()]
    found = find_credentials(text_docs(rows), labelled).collect()
    learned = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.secrets if s.learned] for r in found}
    assert all([secret] == [s for _, s in learned[i]] for i, secret in hidden.items())
    assert {learned[i][0][0] for i, secret in hidden.items() if secret.startswith("sk_")} == {"service"}
    assert not any(spans for i, spans in learned.items() if i not in hidden)


def test_automaton_generalises_a_format():
    letters = string.ascii_uppercase + string.digits
    automaton = FormatAutomaton([f"AKIA{key(16, letters)}" for _ in range(400)])
    unseen = automaton.log_probability(f"AKIA{key(16, letters)}")
    assert unseen > automaton.log_probability(f"QKIA{key(16, letters)}") + 4
    assert unseen > automaton.log_probability(f"AKIA{key(16, string.ascii_lowercase)}") + 20

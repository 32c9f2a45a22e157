"""Secrets and personal data in texts; all credentials, names and numbers are made up for the tests."""

import random
import re
import time

import pytest

from markloom.llm import personal_data, secrets


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


def plain_secrets(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def plain_personal_data(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    spans = [("email", *m.span()) for m in re.finditer(email, text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer("[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


@pytest.mark.parametrize("find, plain, pieces", [
    (secrets.spans_of, plain_secrets, ["password", "Token", "api_key", "apikey", "ſecret", '"', "'", " ", "=", ":", "abc", "12f", "AKIA", "QX7", "0af3", "-", "é", "\n"]),
    (lambda t: personal_data.candidates(t), plain_personal_data, ["a", "b.c", "@", ".", "d-e", "12", "255", "1", "4111 1111", "-", " ", "+1", "(0)", "%", "é", "0", "\n"]),
])
def test_base_spans_equal_plain_patterns_on_random_texts(find, plain, pieces):
    rng = random.Random(13)
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 40)))
        want = plain(text)
        kinds = ("assign", "access", "hex", *personal_data.BASE_KINDS)
        assert sorted(s for s in find(text) if s[0] in kinds) == sorted(want), text


@pytest.mark.parametrize("text, found", [
    ('db_pwd = b"Zq9fK2mmP0s7"', ["Zq9fK2mmP0s7"]),
    ("db_pwd = rf'Zq9fK2mmP0s7'", ["Zq9fK2mmP0s7"]),
    ('db_pwd = """Zq9f\nK2mm"""', ["Zq9f\nK2mm"]),
    ("<pwd>Zq9fK2mmP0s7</pwd>", ["Zq9fK2mmP0s7"]),
    ('db_pwd = os.environ.get("DB_PWD", "Zq9fK2mm")', ["Zq9fK2mm"]),
    ('db_pwd = os.environ.get("DB_PWD")', []),
    ('sort_key = "created_at_desc"', []),
    ('primary_key = "customer_identifier"', []),
])
def test_literals_of_usual_syntax(text, found):
    assert [text[s:e] for k, s, e in secrets.spans_of(text) if k == "literal"] == found


@pytest.mark.parametrize("piece", ["=", "a=", "pwd=f(a,", "pwd='''", "<a>", 'pwd="\\'])
def test_a_megabyte_of_signs_is_read_quickly(piece):
    begun = time.process_time()
    secrets.spans_of(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begun < 8


@pytest.mark.parametrize("text, name, gazetteer", [
    ("ask Mr Xavi Quux", "Xavi Quux", 0), ("and Emma Jones wrote", "Emma Jones", 1), ("Ulf Miller", "Ulf Miller", 1), ("in Mary Land", "Mary Land", -1),
    ("Emma jones", None, 0), ("XEmma Jonesy", None, 0),
])
def test_names_are_proposed_by_lists_and_titles(text, name, gazetteer):
    spans = [c for c in personal_data.candidates(text) if c[0] == "name"]
    assert [text[s:e] for _, s, e in spans] == ([name] if name else [])
    assert all(personal_data.votes(text, *c)[2] == gazetteer for c in spans)

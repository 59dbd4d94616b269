"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string
import sysconfig
import time
from collections import Counter
from itertools import pairwise
from math import log2
from pathlib import Path

import pytest

from shelfcast.llm.queries import secret_findings
from shelfcast.llm.secret_scan import LITERAL, BIGRAM_SURPRISAL, find_secrets, scan_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

FAKE_SECRET = "Zq8!rT2x9Lm"


def find_literal_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (name, text[start:end])
        for kind, start, end, name, _ in scan_text(text)
        if kind == LITERAL
    ]


@pytest.mark.parametrize(
    ("template", "name"),
    [
        ("db_password = '%s'", "db_password"),
        ('self.api_key: str = b"%s"', "api_key"),
        ("const authToken = `%s`;", "authToken"),
        ('var clientSecret string = "%s"', "clientSecret"),
        ('pwd := "%s"', "pwd"),
        ('pwd <- "%s"', "pwd"),
        ('char passwd[16] = "%s";', "passwd"),
        ("$settings['smtp_pass'] = '%s';", "smtp_pass"),
        ("'secret' => '%s',", "secret"),
        ('{"user": "al", "accessKey": "%s"}', "accessKey"),
        ("database:\n  password: %s\n  port: 5432", "password"),
        ("export SIGNING_KEY=%s", "SIGNING_KEY"),
        ("spring.datasource.password=%s", "spring.datasource.password"),
        ("tool --user=al --password=%s --fast", "password"),
        ('#define API_TOKEN "%s"', "API_TOKEN"),
        ("ENV APP_SECRET %s", "APP_SECRET"),
        ("<passphrase>%s</passphrase>", "passphrase"),
        ('<add key="MailPassword" value="%s"/>', "MailPassword"),
        ("- name: DB_PASSWORD\n  value: %s", "DB_PASSWORD"),
        ('x = os.getenv("API_KEY", "%s")', "API_KEY"),
        ('client.setPassword("%s");', "Password"),
        ('link = "Server=db;Password=%s;Pooling=true"', "Password"),
        ("see https://host.test/a?b=1&token=%s&c=2", "token"),
        ("postgres://al:%s@db.test/shop", "password"),
        ("Don't tell. Note: password = '%s' isn't safe", "password"),
        ('private_key = """%s"""', "private_key"),
        ("db:\n  password: |\n    %s\n  port: 5432", "password"),
        ("config: |\r\n  token: >-\r\n    %s\r\n  user: al", "token"),
        ('user, password = "administrator-1", "%s"', "password"),
        ("const [pwd, retries] = ['%s', 3];", "pwd"),
        ('connect(host, password="%s", user="administrator-1")', "password"),
        ('passwords = ["%s"]', "passwords"),
        ('{"api_keys": [\n  "none",\n  "%s"\n]}', "api_keys"),
        ('args = ["--fast", "--password=%s"]', "password"),
    ],
)
def test_detects_literal_secrets_across_syntaxes(template, name):
    assert find_literal_secrets(template % FAKE_SECRET) == [(name, FAKE_SECRET)]


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (f"a = '{FAKE_SECRET}'\nb = a\nconnect(password=b)", [FAKE_SECRET]),
        ("a = 'Zq8!'; b = 'rT2'; password = a + b + 'x9'", ["Zq8!", "rT2", "x9"]),
        ("a='Zq8!'; b='rT2x9'; password=a+b", ["Zq8!", "rT2x9"]),
        ("password = 'Zq8!'\npassword += 'rT2x9'", ["Zq8!", "rT2x9"]),
        ('A=Zq8rT\npassword="${A}2x9$A"', ["Zq8rT", "2x9"]),
        (
            'password = (\n    "Zq8!"\n    "rT2"\n    + "x9"\n)\n"doc 123"',
            ["Zq8!", "rT2", "x9"],
        ),
        (f"a, b = 'harmless 1234', '{FAKE_SECRET}'\npassword = [b]", [FAKE_SECRET]),
        (f"password=${{later}}\nlater={FAKE_SECRET}", [FAKE_SECRET]),
        (
            f"a = 'harmless 1234'\na = '{FAKE_SECRET}'\npassword = a\na = 'other 5678'",
            [FAKE_SECRET],
        ),
    ],
)
def test_constants_propagate_to_sensitive_names(text, parts):
    assert find_literal_secrets(text) == [("password", part) for part in parts]


@pytest.mark.parametrize(
    "text",
    [
        f"greeting = '{FAKE_SECRET}'",
        f"public_key = '{FAKE_SECRET}'",
        "password_file = '/etc/app/pw1.txt'",
        "password = input_password",
        "password = inputPasswordFromTheUser",
        "SECRET_KEY=settings.DJANGO_SECRET_KEY",
        "token = XMLHttpRequestAuthToken",
        "token = 'internationalization'",
        "password = read_password2(prompt)",
        "password = os.environ['PW']",
        "password: ${DB_PASSWORD_2}",
        "api_key = '<your key here>'",
        "token = 'your-token-123456'",
        "password = '********'",
        "Password: forgotten again",
        "max_tokens = 128000123",
        "password = a\na = password",
    ],
)
def test_ignores_benign_assignments(text):
    assert find_literal_secrets(text) == []


@pytest.mark.parametrize(
    "key", ["kQzXvBnMwErTyUiOpAsD", "kqzxvbnmwjrtyuhgpfsd", "XKQZ-WVJB-PFGH"]
)
def test_detects_random_alphabetic_keys(key):
    assert find_literal_secrets(f"SECRET_KEY={key}") == [("SECRET_KEY", key)]
    assert find_literal_secrets(f"a = '{key}'; token = a") == [("token", key)]
    assert find_literal_secrets(f"a = '{key[:7]}'; auth = a + '{key[7:]}'") == [
        ("auth", key[:7]),
        ("auth", key[7:]),
    ]


@pytest.mark.parametrize("alphabet", [string.ascii_letters, string.ascii_lowercase])
def test_recall_on_random_twenty_letter_keys(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=20)) for _ in range(1000)]
    assert sum(bool(find_literal_secrets(f"AUTH={key}")) for key in keys) >= 950


def test_bigram_surprisal_matches_standard_library_source():
    modules = sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    source = " ".join(module.read_text("utf-8") for module in modules)
    words = re.findall("[a-z]{3,}", source.lower())
    bigram_counts = Counter(bigram for word in words for bigram in pairwise(word))
    errors = []
    for first, row in BIGRAM_SURPRISAL.items():
        counts = [
            bigram_counts[first, second] + 0.5 for second in string.ascii_lowercase
        ]
        expected_bits = [min(round(log2(sum(counts) / n)), 9) for n in counts]
        errors += [abs(bits - int(digit)) for bits, digit in zip(expected_bits, row)]
    # Allow some error: the counts depend on the Python version and on which modules are read.
    assert sum(errors) / len(errors) < 0.5


def test_pattern_matches_have_exact_spans():
    text = (
        "é API_KEY='abcdef0123456789' token=short AKIA0123456789ABCD AKIA0123456789ABC"
    )
    text += " ſecret=ABCDEFGHIJKLM 0123456789abcde"
    assert [finding[:3] for finding in scan_text(text) if finding[0] != LITERAL] == [
        ("assign", 2, 27),
        ("hex", 11, 27),
        ("access", 41, 59),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a:",
        "a.",
        "-",
        "a='",
        'a="b="+',
        "a=a+a\n",
        "a = b + ",
        "<a>",
        "://a:",
        "a= ",
        "${",
    ]
    + [
        'a=""": ',
        "a=''': ",
        "a=[",
        'a=[",",',
        "a, ",
        "a,b=c,\n",
        ";a,",
        "a=(\n",
        " a: |\n",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    scan_text("a='1'\n" + unit * 30_000 + "password=a")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("unit", ["a=", "a:", "a:=", "a+="])
@pytest.mark.parametrize("ending", ["f()", "f[0]", "f:"])
def test_long_assignment_chain_without_a_literal_is_not_rescanned(unit, ending):
    start_time = time.process_time()
    assert find_literal_secrets(f"{unit * 30_000}{ending}\npwd={FAKE_SECRET}") == [
        ("pwd", FAKE_SECRET)
    ]
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark):
    long_text = "😀 " * 100_000 + f"pwd='{FAKE_SECRET}'"
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text])
    )
    rows = (
        find_secrets(docs_df.withColumnRenamed("word", "secrets"))
        .orderBy("doc_id")
        .collect()
    )

    expected = [(LITERAL, 200_005, 200_016, "pwd", 1.0)]
    assert [row.secrets for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        expected,
        expected,
    ]
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes_on_sample_data(spark, larger_sample_dir):
    assign_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = {
        "assign": (assign_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    rows_by_id = {
        row.doc_id: row for row in secret_findings(spark, larger_sample_dir).collect()
    }

    for doc in read_sample_rows(larger_sample_dir, "documents"):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(patterns.items())
            for match in re.finditer(pattern, doc["text"])
            if len(match[1]) >= min_length
        )
        row, expected_spans = rows_by_id[doc["doc_id"]], [span[2] for span in spans]
        assert list(row[1:4]) == [
            sum(span[1] == rank for span in spans) for rank in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert any(row.n_assign and LITERAL in row.spans for row in rows_by_id.values())

"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import time

import pytest

from curveledger.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    scan_secrets,
    format_spans,
)
from tests.builders import make_df, get_physical_plan, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)

FAKE_SECRET = "m4de-Up!v@lue9"
FAKE_HEX_TOKEN = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def spans(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("my API_key : 'abcdef' ok", [("assign", "API_key : 'abcdef")]),
        ("token=abcde", []),
        ("to\N{KELVIN SIGN}en=abcdef", []),
        ("secret=token:abcdef", [("literal", "token:abcdef")]),
        (
            f'token = "{FAKE_HEX_TOKEN}"',
            [("assign", f'token = "{FAKE_HEX_TOKEN}'), ("hex", FAKE_HEX_TOKEN)],
        ),
        (f"x{FAKE_HEX_TOKEN[1:]} {FAKE_HEX_TOKEN.upper()} {FAKE_ACCESS_KEY[:-1]}", []),
        (f"{FAKE_ACCESS_KEY}x", [("access", FAKE_ACCESS_KEY)]),
    ],
)
def test_matches_secret_patterns(text, expected):
    assert spans(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        f'DB_PASS = "{FAKE_SECRET}"',
        f"db:\n  pwd: {FAKE_SECRET}\n",
        f"privateKey := `{FAKE_SECRET}`",
        f"'auth' => '{FAKE_SECRET}',",
        f'password: str = "{FAKE_SECRET}"',
        f'os.environ["SIGNING_KEY"] = "{FAKE_SECRET}"',
        f"tool --passphrase {FAKE_SECRET} --verbose",
        f"<credentials>{FAKE_SECRET}</credentials>",
        f'source.setPassword("{FAKE_SECRET}");',
        f"define('AUTH_SALT', '{FAKE_SECRET}');",
        f'<add key="Smtp.Password" value="{FAKE_SECRET}" />',
        f"- name: DB_PASSWORD\n  value: {FAKE_SECRET}",
        f'connect(user="me", pwd="""{FAKE_SECRET}""")',
        f'a = "{FAKE_SECRET}"\nb = a\nother = "n0t-the-0ne!x"\npwd = b',
        f'a = "n0t-the-0ne!x"; a = "{FAKE_SECRET}"; pwd = "" + a',
        f'A={FAKE_SECRET}\nexport DB_PASS="${{A}}"',
        f'#define WIFI_PASS "{FAKE_SECRET}"',
        f"FROM base\nENV DB_PASS {FAKE_SECRET}\n",
        f'static const char pwd[32] = "{FAKE_SECRET}";',
        f'var signingKey string = "{FAKE_SECRET}"',
        f"pwd = '''{FAKE_SECRET}'''",
        f'pwd = os.getenv("SETTING", "{FAKE_SECRET}")',
        f'value = os.environ.get("DB_PASS", "{FAKE_SECRET}")',
        f'pair = ("pwd", "{FAKE_SECRET}")',
        f'const pwd = process.env.SETTING || "{FAKE_SECRET}";',
        f'DB_PASS="${{SETTING:-{FAKE_SECRET}}}"',
        f'class Site:\n    A = "{FAKE_SECRET}"\nconnect(pwd=Site.A)',
        f"shared: &first {FAKE_SECRET}\nother: &second n0t-the-0ne!x\npwd: *first",
        f"private_key: |\n  {FAKE_SECRET}\nother: n0t-the-0ne!x",
        f'run: |\n  set -e\n  DSN="Server=db;Pwd={FAKE_SECRET};Port=1"\n',
        f'header = "Authorization: Bearer {FAKE_SECRET}"',
        f"link=https://host.invalid/list?page=2&auth={FAKE_SECRET}&sort=up",
        f'A="{FAKE_SECRET}"\nDSN=postgres://me:${{A}}@host.invalid/db',
        f'a = "{FAKE_SECRET}"; note = "a=n0t-the-0ne!x"; pwd = a',
    ],
)
def test_detects_literal_that_flows_to_sensitive_name(text):
    assert spans(text) == [("literal", FAKE_SECRET)]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{FAKE_SECRET}"; monkey = "{FAKE_SECRET}"; password_file = "{FAKE_SECRET}"',
        f'pwd = a\na = "{FAKE_SECRET}"',
        'pwd = getpass.getpass(); pwd = os.environ["SOME_NAME_1"]; setPassword(userInput1)',
        'pwd = "<your password>"; pwd = "xxxxxxxxxxxx"; pwd = "${FROM_OUTSIDE_1}"; pwd = "[REDACTED]"',
        'pwd = process.env.SOME_SETTING; pwd = os.getenv("SOME_NAME_1", fallback1)',
        'ask = "Your pwd: " + userInput1 + " was refused"',
        "See https://host.invalid:8080/a@b, ssh://git@host.invalid:22/x or db://me:${FROM_OUTSIDE_1}@host.invalid",
        "The key: understanding. Their pass: breathtaking, and pwd == something0Else.",
    ],
)
def test_ignores_non_secret_literals_and_prose(text):
    assert spans(text) == []


@pytest.mark.parametrize("form", ["Open {} first", 'dsn = "{}"', "DSN={}"])
def test_redacts_url_password_without_sensitive_name(spark, form):
    redacted_df = redact_secrets(
        documents(spark, [form.format("amqp://me:m4de-Up9x@host.invalid:5672/q")])
    )
    assert collect_sorted(redacted_df, "text") == [
        (form.format("amqp://me:[REDACTED]@host.invalid:5672/q"),)
    ]


@pytest.mark.parametrize(
    ("text", "pieces"),
    [
        (
            'a = "m4de"; b = "-Up!"; other = "n0t"; pwd = a + b + "v@l9"',
            ["m4de", "-Up!", "v@l9"],
        ),
        ('pwd = (\n    "m4de-"\n    "Up!v@"\n)', ["m4de-", "Up!v@"]),
        ('a = "m4de"; pwd = a + a + a', []),
        (f'a = "{FAKE_SECRET}"; auth = "me" + ":" + a', [FAKE_SECRET]),
        (f'credentials = "user=me;pwd={FAKE_SECRET}"', [f"user=me;pwd={FAKE_SECRET}"]),
        (
            "signing_key: >-\n  bWFkZSB1cA\n  Zm9yIHRlc3Q=\nport: 1",
            ["bWFkZSB1cA\n  Zm9yIHRlc3Q="],
        ),
    ],
)
def test_multipart_secret_is_evaluated_as_one_value(text, pieces):
    assert spans(text) == [("literal", piece) for piece in pieces]


@pytest.mark.parametrize("unit", ["a=", "a:"])
def test_long_assignment_chain_ending_in_call_takes_linear_time(unit):
    start_time = time.process_time()
    assert spans(unit * 50_000 + f'setPassword("{FAKE_SECRET}")') == [
        ("literal", FAKE_SECRET)
    ]
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "unit",
    [
        'pwd="',
        "a=a+a\n",
        "key ",
        "-",
        "pwd='\\",
        "<pwd>",
        "pwd=${",
        " pwd: |\n",
        "a=${a:",
        "://a:",
        "?pwd=",
        "a=a.",
    ],
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_secrets(f'a="{FAKE_SECRET}"\n' + unit * 30_000 + "\npwd=a")
    assert time.process_time() - start_time < 5


def test_scan_uses_code_point_offsets_and_does_not_truncate_long_texts(spark):
    scanned_df = scan_secrets(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "😀" * 500_000 + f" {FAKE_HEX_TOKEN} pwd={FAKE_SECRET}"],
        )
    )
    actual = collect_sorted(
        scanned_df.select(format_spans(scanned_df.findings).alias("spans"))
    )
    assert actual == [("",)] * len(EDGE_CASE_TEXTS) + [
        ("hex:500001:500025,literal:500030:500044",)
    ]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    raw_text = f'{FAKE_HEX_TOKEN} é token = "{FAKE_HEX_TOKEN}" pwd: {FAKE_SECRET}'
    redacted_text = '[REDACTED] é token = "[REDACTED]" pwd: [REDACTED]'
    input_df = with_colliding_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, raw_text), (1, raw_text), (None, "a key point"), (2, None), (3, "")],
        )
    )
    redacted_df = redact_secrets(input_df)
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (None, "a key point"),
        (1, redacted_text),
        (1, redacted_text),
        (2, None),
        (3, ""),
    ]
    assert collect_sorted(scan_secrets(redacted_df), "findings") == [([],)] * 5
    assert_columns_preserved(redacted_df, input_df)
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(redact_secrets(documents(spark, []))).collect() == []

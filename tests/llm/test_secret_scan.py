"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
import time

import pytest

from casegraph.llm.queries import secret_spans
from casegraph.llm.secret_scan import (
    find_secrets,
    name_sensitivity,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.tables import physical_plan, collect_sorted

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def detected_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end], secret.target)
        for secret in find_secrets(text, 0.5)
    ]


@pytest.mark.parametrize(
    ("text", "literals", "target"),
    [
        ('db_pass = "tr0ub4dor&3"', ["tr0ub4dor&3"], "db_pass"),
        (
            '{"clientSecretValue": "blue horse battery"}',
            ["blue horse battery"],
            "clientSecretValue",
        ),
        ("db:\n  pwd: Zx81!qq-7\n  host: h0st-Name1", ["Zx81!qq-7"], "pwd"),
        ('privateKey: str = r"Zx81\\"qq"', ['Zx81\\"qq'], "privateKey"),
        ("$c['signing_key'] => 'Zx81qq77';", ["Zx81qq77"], "signing_key"),
        ("authToken := `Zx81qq77`", ["Zx81qq77"], "authToken"),
        ('#define WIFI_PASSPHRASE "Zx81qq77"', ["Zx81qq77"], "WIFI_PASSPHRASE"),
        ("run --password Zx81qq77 --user Bob12345", ["Zx81qq77"], "password"),
        ('setProperty("db.password", "Zx81qq77")', ["Zx81qq77"], "db.password"),
        ("<password>Zx81qq77</password>", ["Zx81qq77"], "password"),
        (
            "Authorization: Bearer Zx81qq77Zy92rr88",
            ["Zx81qq77Zy92rr88"],
            "Authorization",
        ),
        ('url = "Server=db;Pwd=Zx81qq77;"', ["Zx81qq77"], "Pwd"),
        ('private_key = """Zx81\nqq77"""', ["Zx81\nqq77"], "private_key"),
        ('a = "Zx81qq77"\nb = a\nself.c = b\nconnect(pwd=self.c)', ["Zx81qq77"], "pwd"),
        (
            'a = "Zx81qq"; b = "77Zy92"; pwd = a + b + "rr88Xx"',
            ["Zx81qq", "77Zy92", "rr88Xx"],
            "pwd",
        ),
        ("A=Zx81qq77\nexport DB_PWD=${A}", ["Zx81qq77"], "DB_PWD"),
        ('a = "Zx81qq77"\nauth = f"Bearer {a}"', ["Zx81qq77"], "auth"),
        (
            'a = "Old1value"\na = "New2value"\npwd = a\na = "Late3value"',
            ["New2value"],
            "pwd",
        ),
        (
            'PRIMARY_DB_PASSWORD = "Qx!7aZk81mq0Lp"',
            ["Qx!7aZk81mq0Lp"],
            "PRIMARY_DB_PASSWORD",
        ),
        ('- name: DB_PASSWORD\n  value: "Qx!7aZk81"', ["Qx!7aZk81"], "DB_PASSWORD"),
        ('<add key="DbPassword" value="Qx!7aZk81"/>', ["Qx!7aZk81"], "DbPassword"),
        ("<name>db.pwd</name>\n<value>Qx!7aZk81</value>", ["Qx!7aZk81"], "db.pwd"),
        ('pwd =\n    "Qx!7aZk81"', ["Qx!7aZk81"], "pwd"),
        ("pwd: >-\n  Qx!7aZk81\nauth:\n  user1: Bob12345", ["Qx!7aZk81"], "pwd"),
        (
            'user, pwd, host = "Bob12345", "Qx!7aZk81", "h0st-Name1"',
            ["Qx!7aZk81"],
            "pwd",
        ),
        ('(user, pwd) = ("Bob12345", "Qx!7aZk81")', ["Qx!7aZk81"], "pwd"),
        ('connect(\n    host, pwd="Qx!7aZk81", user="Bob12345")', ["Qx!7aZk81"], "pwd"),
        (
            r'{"body": "{\"pwd\": \"Qx!7aZk81\", \"user\": \"Bob12345\"}"}',
            ["Qx!7aZk81"],
            "pwd",
        ),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, literals, target):
    assert detected_secrets(text) == [
        ("literal", literal, target) for literal in literals
    ]


@pytest.mark.parametrize(
    "around",
    [
        "%s",
        'code = """\n%s\nprint(1)"""',
        '{"code": "%s", "user": "Bob12345"}',
        'a = """b = `c = "%s"`"""',
        'code = "x = 1; " + "%s" + Name_77x + "end"',
    ],
)
def test_assignment_nested_in_string_is_fully_parsed(around):
    text = around % "pwd = 'Qx7a' + 'Zk81!mq0Lp' + 'Rr55#tt'"
    assert detected_secrets(text) == [
        ("literal", literal, "pwd") for literal in ("Qx7a", "Zk81!mq0Lp", "Rr55#tt")
    ]


@pytest.mark.parametrize(
    "unit", ["a=b + ", "'a=' + ", "a='b' + ", "a=`b='c' + 'd'` + "]
)
def test_adversarial_nested_assignments_scan_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(f'x="""y={unit * 20_000}"""', 0.5)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "text",
    [
        'pwd = os.environ["DB_PWD_2"]',
        "pwd = read_it(1234)",
        "pwd = settings.admin_pwd",
        'pwd = "<your password>"',
        "pwd: ${FROM_ELSEWHERE}",
        'pwd = ""',
        'public_key = "Zx81qq77Zy92rr88"',
        'password_file = "Zx81qq77"',
        'private_key = "/etc/keys/id_2048"',
        'if pwd == "Zx81qq77":',
        'title = "Zx81qq77"',
        "The key: patience. A pass: easily won.",
    ],
)
def test_no_false_positives_in_code_or_prose(text):
    assert detected_secrets(text) == []


def test_name_sensitivity_depends_on_trailing_words():
    names = [
        "DB_PASSWORD",
        "dbpassword",
        "apiKeyProd",
        "AWS_SECRET_ACCESS_KEY",
        "compass",
        "max_token",
        "token_count",
    ]
    assert list(map(name_sensitivity, names)) == [1, 1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("seed", range(30))
def test_detected_literals_match_simulated_data_flow(seed):
    rng, bindings, lines, expected = random.Random(seed), {}, [], set()
    for _ in range(25):
        terms = [
            rng.choice([*bindings, *[f'"Zx!{rng.getrandbits(40)}"'] * 4])
            for _ in range(rng.randint(1, 3))
        ]
        names = rng.sample(
            ["a", "b", "c", "d", "e", "db_pwd"], rng.choice([1, len(terms)])
        )
        values = [bindings.get(term, {term.strip('"')}) for term in terms]
        bindings |= dict(
            zip(names, values if len(names) > 1 else [set().union(*values)])
        )
        lines.append(
            f"{', '.join(names)} = {(', ' if len(names) > 1 else ' + ').join(terms)}"
        )
        expected |= bindings.get("db_pwd", set())
    assert {literal for _, literal, _ in detected_secrets("\n".join(lines))} == expected


@pytest.mark.parametrize(
    "unit",
    ["a,", "a,b=", "\na,b=", "\\", 'a=\\"', "a=\n'", "a=\n b", "name=a ", 'name=\\"'],
)
def test_adversarial_tuples_and_escapes_scan_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets("x=\n" + unit * 50_000, 0.5)
    assert time.process_time() - start_time < 5


def reference_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    sorted_spans = sorted(
        (start, rank, kind, end)
        for rank, kind in enumerate(spans)
        for start, end in spans[kind]
    )
    return list(map(len, spans.values())), ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted_spans
    )


def test_reports_all_pattern_matches_with_code_point_offsets(
    spark, tmp_path, sample_texts
):
    synthetic_texts = [
        f'😀é TOKEN = "{HEX}" {ACCESS} {ACCESS[:-1]} {HEX[:23]}',
        "token=abc secret: abcdef paßword=abcdefg ſecret=abcdefg ApiKey':'a/b+c=d' token=token=abcdef",
        'x = "Zx81qq77"; pwd = x; password=yourpassword',
    ]
    texts = dict(enumerate([*sample_texts.values(), *synthetic_texts]))
    documents(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned_df = secret_spans(spark, str(tmp_path))
    for doc_id, *counts, digest, spans in collect_sorted(scanned_df):
        expected_counts, expected_spans = reference_pattern_matches(texts.pop(doc_id))
        assert (counts, digest) == (
            expected_counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in spans.split(",") if not span.startswith("literal")
            )
            == expected_spans
        )
    assert (
        not texts
        and spans == "literal:5:13,assign:25:46"
        and physical_plan(scanned_df).count("EvalPython") == 1
    )


@pytest.mark.parametrize(
    "unit",
    [
        'a="',
        "a=",
        "a",
        "-",
        "a ",
        "a=a;",
        '"',
        "<a>",
        "a=b+",
        "a='''",
        " ",
        "a:\t",
        'a="b""',
        '"a=" + ',
    ],
)
def test_adversarial_texts_scan_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets("x=" + unit * 50_000, 0.5)
    assert time.process_time() - start_time < 5


def test_scans_and_redacts_edge_case_rows_independently(spark):
    corpus_df = documents(
        spark, [*EDGE_CASE_ROWS, (9, f'token="{HEX}" and {ACCESS}.')], "secrets"
    )
    counts = collect_sorted(scan_secrets(corpus_df).selectExpr("size(secrets)"))
    assert counts == [(0,)] * len(EDGE_CASE_ROWS) + [(3,)]
    redacted_df = redact_secrets(corpus_df)
    expected_df = documents(
        spark, [*EDGE_CASE_ROWS, (9, 'token="[REDACTED]" and [REDACTED].')], "secrets"
    )
    assert (
        collect_sorted(redacted_df) == collect_sorted(expected_df)
        and scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    corpus_df = documents(spark, [(1, f'é my_token = "{HEX}"')])
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:5:46,hex:14:46"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert collect_sorted(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, expected_spans)
    ]
    assert collect_sorted(redact_secrets(corpus_df), "text") == [
        ('é my_token = "[REDACTED]"',)
    ]

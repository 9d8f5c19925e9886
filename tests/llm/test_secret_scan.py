"""Tests for secret detection and redaction. All credentials are synthetic and grant no access."""

from __future__ import annotations

import random
import string
import uuid

import pytest
from pyspark.sql import functions as F

from lakehaul.llm.secret_scan import (
    REDACTED,
    find_secrets,
    fit_secret_forest,
    redact_secrets,
)
from lakehaul.llm.starter_findings import generate_synthetic_findings
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, explain_plan

_rng = random.Random(0)


def random_string(alphabet: str, length: int) -> str:
    return "".join(_rng.choices(alphabet, k=length))


def make_pem_block(label: str, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{random_string(BASE62, 64)}\n{random_string(BASE62, 10)}==\n-----END {label}-----"


HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
CREDENTIALS = [
    ('token = "{}"', random_string(HEX, 40)),
    ('TOKEN = "{}"!!', random_string(HEX, 40).upper()),
    ('{{"api_key": "{}"}}', random_string(BASE62, 32)),
    ("export SERVICE_SECRET_ACCESS_KEY={}", random_string(BASE62, 40)),
    ("signed in with {} yesterday", "ghp_" + random_string(BASE62, 36)),
    ("é 😀 {}", "AKIA" + random_string(string.ascii_uppercase + "234567", 16)),
    ("password: {}", "Maple73!x"),
    ("Authorization: Bearer {}", random_string(BASE62, 48)),
    (
        "{}",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(BASE62, 64)}\n{random_string(BASE62, 30)}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "https://api.example.org/v1/items?page=2&api_key={}&sort=name",
        random_string(HEX, 32),
    ),
    ("DATABASE_URL=postgres://admin:{}@db.example.org/app", random_string(BASE62, 14)),
    ('url = "jdbc:mysql://root:{}@db.example.org/app"', "Oak@41z"),
    ("login --password {} --verbose", random_string(BASE62, 12)),
    ("my password is {}", "Birch58#"),
    ("<password>{}</password>", random_string(BASE62, 12)),
    ("'password' => '{}',", random_string(BASE62, 12)),
    ("password     =     {}", random_string(BASE62, 12)),
    ('password = "{}"', "k3Z(q,7;Xw9b"),
    (
        "{}",
        make_pem_block(
            "RSA PRIVATE KEY",
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_string(HEX, 32)}\n\n",
        ),
    ),
    ("{}", make_pem_block("PGP PRIVATE KEY BLOCK", "Version: 2\n\n")),
    ('"private_key": "{}"', make_pem_block("PRIVATE KEY").replace("\n", "\\n")),
    (
        "{}\nand here the key breaks off",
        f"-----BEGIN PRIVATE KEY-----\n{random_string(BASE62, 64)}\n{random_string(BASE62, 64)}",
    ),
]
NON_SECRETS = [
    f"commit {random_string(HEX, 40)}",
    f"sha256: {random_string(HEX, 64)}",
    f"request_id={uuid.UUID(random_string(HEX, 32))}",
    'api_key = "YOUR_API_KEY_HERE"',
    'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "see https://example.org/guides/getting-started/installation",
    f"order {random_string(string.digits, 16)}",
    "Note: everything",
    f"https://video.example.org/watch?v={random_string(BASE62, 11)}",
    f"https://docs.example.org/document/d/{random_string(BASE62, 44)}/edit",
    f"https://example.org/?utm_source=news&fbclid={random_string(BASE62, 40)}",
    "postgres://user:password@localhost/app",
    "the password is incorrect.",
    "use a password manager",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_detects_credentials_with_exact_spans(spark, forest):
    templates = [
        f"{prose(n, 20)} {pattern} {prose(-n, 20)}"
        for n, (pattern, _) in enumerate(CREDENTIALS)
    ]
    texts = [
        template.format(value) for template, (_, value) in zip(templates, CREDENTIALS)
    ]
    results = sorted(find_secrets(documents(spark, enumerate(texts)), forest).collect())
    spans = [
        [text[start : start + length] for start, length, _ in row.secrets]
        for text, row in zip(texts, results)
    ]
    assert spans == [[value] for _, value in CREDENTIALS]
    assert [row.redacted for row in results] == [
        template.format(REDACTED) for template in templates
    ]


def test_non_secrets_are_candidates_but_not_redacted(spark, forest):
    texts = [
        f"{prose(n, 20)} {phrase} {prose(-n, 20)}"
        for n, phrase in enumerate(NON_SECRETS)
    ]
    results = sorted(find_secrets(documents(spark, enumerate(texts)), forest).collect())
    assert all(row.n_candidates for row in results)
    assert [row.redacted for row in results] == texts


def test_forest_accuracy_on_held_out_findings(spark, forest):
    held_out_df = (
        generate_synthetic_findings(spark, 10_000)
        .offset(8_000)
        .selectExpr("struct(*) AS finding", "is_secret")
    )
    is_correct = (F.expr(forest.score("finding")) >= 0.5) == F.col("is_secret")
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


def test_forest_learns_path_feature_from_custom_findings(spark):
    findings_df = spark.range(400).selectExpr(
        "sha1(STRING(id)) AS value",
        "'token = ' AS before",
        "STRING(NULL) AS after",
        "IF(id % 2 = 0, 'deploy/.env', 'tests/fixtures.py') AS path",
        "IF(id < 390, id % 2 = 0, NULL) AS is_secret",
    )
    docs = findings_df.selectExpr(
        "is_secret AS doc_id", "before || value AS text", "path"
    ).where("doc_id IS NOT NULL")
    result_df = find_secrets(docs, fit_secret_forest(findings_df), path="path")
    assert to_multiset(result_df.select("doc_id", "n_secrets")) == {
        (True, 1): 195,
        (False, 0): 195,
    }


def test_redaction_changes_only_rows_with_credentials_and_runs_in_jvm(spark, forest):
    clean_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert redact_secrets(clean_df, forest).dtypes == clean_df.dtypes
    assert to_multiset(redact_secrets(clean_df, forest)) == to_multiset(clean_df)

    lines = [f'token = "{random_string(HEX, 40)}"\n' for _ in range(3_000)]
    secrets_df = documents(spark, [(1, "".join(lines))])
    [row] = redact_secrets(secrets_df, forest).collect()
    assert (row.text, row.n_chars) == (f'token = "{REDACTED}"\n' * 3_000, len(row.text))
    assert [
        span.start for span in find_secrets(secrets_df, forest).first().secrets
    ] == list(range(9, 51 * 3_000, 51))
    plan = explain_plan(
        redact_secrets(
            spark.range(9).selectExpr("STRING(id) AS text", "'' AS source"), forest
        )
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "UDF", "Exchange")
    )


def test_empty_tables(spark, forest):
    assert find_secrets(documents(spark, []), forest).collect() == []
    untrained_forest = fit_secret_forest(generate_synthetic_findings(spark, 0))
    assert (
        find_secrets(documents(spark, [(1, NON_SECRETS[0])]), untrained_forest)
        .first()
        .redacted
        == f"commit {REDACTED}"
    )

"""Synthetic labelled findings to bootstrap the secret classifier until a team has triaged findings of its own.

They are generated from public credential formats and common false positives. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakehaul.llm.secret_scan import CONTEXT_CHARS, DICTIONARY

_CREDENTIAL_NAMES = [
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "ACCESS_TOKEN",
    "SECRET_KEY",
    "auth",
]
_PASSWORD_NAMES = ["password", "passwd", "DB_PASSWORD", "pwd", "passphrase"]
_NON_SECRET_NAMES = [
    "commit",
    "sha256",
    "checksum",
    "md5",
    "etag",
    "id",
    "request_id",
    "uuid",
    "digest",
    "revision",
]
_SEPARATORS = [' = "', '="', "=", ": ", '": "', " = ", " ", " is ", ">", '" => "']
_KEY_PREFIXES = [
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "hf_",
    "npm_",
    "AIza",
]
_URL_PARAMETERS = [
    "v",
    "list",
    "ref",
    "q",
    "page",
    "cursor",
    "gclid",
    "fbclid",
    "utm_campaign",
]
_PLACEHOLDERS = [
    "YOUR_API_KEY_HERE",
    "changeme",
    "your-token-here",
    "os.environ.get",
    "$DB_PASSWORD",
    "example",
]
_SYLLABLES = "ba con de ex for ge hin ing keit lo ment na or pre qui re sch tion un ver wa zu".split()
_PATHS = [
    "",
    "",
    "",
    "crawl",
    ".env",
    "config/app.yaml",
    "src/main.py",
    "docs/setup.md",
    "tests/data.py",
    "go.sum",
]


def generate_synthetic_findings(
    spark: SparkSession, n_examples: int = 8_000
) -> DataFrame:
    """Generate `n_examples` deterministic training rows for `fit_secret_forest`."""
    templates = _build_finding_templates()
    when_clauses = " ".join(
        f"WHEN {index} THEN struct({value} AS value, {prefix} AS lead, {is_secret} AS is_secret)"
        for index, (is_secret, prefix, value) in enumerate(templates)
    )
    seed_df = spark.range(n_examples, numPartitions=1).selectExpr(
        "id",
        "sha2(CAST(id AS STRING), 512) AS hex",
        "translate(base64(unhex(sha2(CAST(-id AS STRING), 512))), '\r\n=', '') AS base64",
        f"transform(sequence(0, 9), n -> {_random_choice_sql(DICTIONARY, 'n')}) AS words",
        f"array_join(transform(sequence(0, 19), n -> {_random_choice_sql(_SYLLABLES, 'n')}), '') AS syllables",
    )
    return seed_df.selectExpr(
        "*", f"inline(array(CASE id % {len(templates)} {when_clauses} END))"
    ).selectExpr(
        "value",
        f"right(concat(right(syllables, 20), ' ', lead), {CONTEXT_CHARS}) AS before",
        "concat(' ', words[8], ' ', words[9]) AS after",
        f"{_random_choice_sql(_PATHS)} AS path",
        "is_secret",
    )


def _random_choice_sql(options: Sequence[str], salt: str = "0") -> str:
    literals = ", ".join(f"'{option}'" for option in options)
    return f"array({literals})[CAST(pmod(xxhash64(id, {salt}, '{options[0]}'), {len(options)}) AS INT)]"


def _random_int_sql(min_value: int, max_value: int) -> str:
    return f"CAST({min_value} + pmod(xxhash64(id, {min_value}, {max_value}), {max_value - min_value + 1}) AS INT)"


def _build_finding_templates() -> list[tuple[bool, str, str]]:
    """Return `(is_secret, prefix, value)` templates, where `prefix` and `value` are SQL expressions."""
    credential_prefix = (
        f"{_random_choice_sql(_CREDENTIAL_NAMES)} || {_random_choice_sql(_SEPARATORS)}"
    )
    password_prefix = (
        f"{_random_choice_sql(_PASSWORD_NAMES)} || {_random_choice_sql(_SEPARATORS)}"
    )
    non_secret_prefix = (
        f"{_random_choice_sql(_NON_SECRET_NAMES)} || {_random_choice_sql(_SEPARATORS)}"
    )
    setting_prefix = f"{_random_choice_sql(['name', 'Note', 'contact', 'title', 'href', 'date', 'class'])} || {_random_choice_sql(_SEPARATORS)}"
    url_user_prefix = "'postgres://' || words[0] || ':'"
    url_query_prefix = f"concat('https://', words[0], '.example.org/', words[1], {_random_choice_sql(['?', '?page=2&'])})"
    no_prefix = "''"

    digest = f"left(IF({_random_int_sql(0, 3)} = 0, upper(hex), hex), 8 * {_random_int_sql(2, 8)})"
    random_key = f"left(IF({_random_int_sql(0, 1)} = 0, base64, translate(base64, '+/', '')), {_random_int_sql(20, 64)})"
    uuid = "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    digits = "translate(hex, 'abcdef', '')"
    password = f"initcap(left(syllables, {_random_int_sql(4, 10)})) || left({digits}, {_random_int_sql(1, 4)})"
    password += f" || {_random_choice_sql(['!', '#', ''])}"
    base64_with_symbols = "translate(base64, 'aeiouAEI', '(,;!$%*_')"
    random_password = f"left(IF({_random_int_sql(0, 2)} = 0, {base64_with_symbols}, base64), {_random_int_sql(10, 20)})"
    public_id = f"left(translate(base64, '+/', '-_'), {_random_int_sql(8, 48)})"
    word = f"left(syllables, {_random_int_sql(6, 32)})"
    word = f"CASE {_random_int_sql(0, 4)} WHEN 0 THEN upper({word}) WHEN 1 THEN initcap({word}) ELSE {word} END"
    name_parts = f"slice(words, 1, {_random_int_sql(2, 6)})"
    name = f"array_join({name_parts}, {_random_choice_sql(['_', '-', '/', '.'])})"
    camel_name = f"array_join(transform({name_parts}, word -> initcap(word)), '') || {_random_choice_sql(['V2', '64', '', ''])}"
    placeholder = _random_choice_sql(_PLACEHOLDERS)
    jwt = "concat('eyJ', left(base64, 33), '.eyJ', reverse(base64), '.', right(base64, 43))"
    return [
        (True, credential_prefix, digest),
        (True, credential_prefix, digest),
        (True, credential_prefix, random_key),
        (True, credential_prefix, uuid),
        (True, no_prefix, random_key),
        (
            True,
            _random_choice_sql(["", "key=", "export VALUE="]),
            f"{_random_choice_sql(_KEY_PREFIXES)} || {random_key}",
        ),
        (
            True,
            _random_choice_sql(["", "aws_access_key_id = "]),
            "'AKIA' || upper(left(translate(base64, '+/', ''), 16))",
        ),
        (True, _random_choice_sql(["Bearer ", ""]), jwt),
        (
            True,
            no_prefix,
            f"'-----BEGIN PRIVATE KEY-----\\n' || repeat(base64 || '\\n', {_random_int_sql(1, 20)})",
        ),
        (True, password_prefix, password),
        (True, password_prefix, random_password),
        (
            True,
            url_user_prefix,
            f"IF({_random_int_sql(0, 1)} = 0, {password}, {random_password})",
        ),
        (
            True,
            f"{url_query_prefix} || {_random_choice_sql(_CREDENTIAL_NAMES)} || '='",
            f"IF({_random_int_sql(0, 2)} = 0, {digest}, {random_key})",
        ),
        (
            True,
            f"{url_query_prefix} || {_random_choice_sql(_URL_PARAMETERS)} || '='",
            f"{_random_choice_sql(_KEY_PREFIXES)} || {random_key}",
        ),
        (
            True,
            "'https://hooks.example.'",
            f"concat('org/', words[0], '/', upper(left(hex, 9)), '/', {random_key})",
        ),
        (
            False,
            f"{url_query_prefix} || {_random_choice_sql(_URL_PARAMETERS)} || '='",
            public_id,
        ),
        (
            False,
            "'https://' || words[0] || '.example.'",
            f"concat('org/', words[1], '/', {public_id})",
        ),
        (
            False,
            url_user_prefix,
            _random_choice_sql(
                [
                    "password",
                    "pass",
                    "secret",
                    "<password>",
                    "$DB_PASSWORD",
                    "xxxxxx",
                    "****",
                ]
            ),
        ),
        (
            False,
            f"{_random_choice_sql(_PASSWORD_NAMES)} || {_random_choice_sql([' ', ' is '])}",
            f"{word} || {_random_choice_sql(['', '', '.', '!', '?', ':'])}",
        ),
        (False, non_secret_prefix, digest),
        (False, no_prefix, digest),
        (False, non_secret_prefix, uuid),
        (False, no_prefix, uuid),
        (
            False,
            _random_choice_sql(["data:image/png;base64,", "integrity: "]),
            f"repeat(base64, {_random_int_sql(1, 8)})",
        ),
        (False, no_prefix, f"left({digits}, {_random_int_sql(16, 24)})"),
        (
            False,
            setting_prefix,
            f"concat_ws({_random_choice_sql(['-', '.', ':', ''])}, left({digits}, 4), 11, right({digits}, 2))",
        ),
        (
            False,
            setting_prefix,
            f"concat(left(syllables, 7), '.', left({digits}, 2), '@', words[0], '.example.org')",
        ),
        (False, no_prefix, word),
        (False, no_prefix, word),
        (False, setting_prefix, word),
        (
            False,
            f"{_random_choice_sql(_CREDENTIAL_NAMES)} || {_random_choice_sql([' ', ': '])}",
            word,
        ),
        (
            False,
            no_prefix,
            f"IF({_random_int_sql(0, 2)} = 0, upper({name}), {name} || {_random_choice_sql(['', '/v2', '-2024'])})",
        ),
        (False, no_prefix, camel_name),
        (False, setting_prefix, name),
        (False, credential_prefix, name),
        (False, credential_prefix, placeholder),
        (False, password_prefix, placeholder),
        (
            False,
            credential_prefix,
            f"repeat({_random_choice_sql(['x', 'X', '0', '*'])}, {_random_int_sql(8, 40)})",
        ),
        (
            False,
            _random_choice_sql(["", "key="]),
            f"{_random_choice_sql(_KEY_PREFIXES)} || repeat('x', {_random_int_sql(16, 40)})",
        ),
    ]

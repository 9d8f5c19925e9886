"""Detect and redact credentials using only Spark SQL functions.

A high-recall regex extracts candidates, and a random forest separates credentials from hashes, identifiers and
placeholders. The forest is trained on labelled findings with Spark ML and then compiled to a single SQL
expression, so a scan is just a projection: no Python UDF, shuffle or broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.llm.expressions import let, running_totals

REDACTED = "[SECRET]"
CONTEXT_CHARS = 40
# Words that commonly appear in identifiers and placeholders.
DICTIONARY = """
    abstract access account address admin application auth base bucket build cache change class client code config
    connection content context create data default delete demo description document dummy email enter environ error
    event example factory fake field file format handler header here home host image index info input insert item
    json label library list local login manager message method model name none null number object option output
    package page pass password path placeholder private process project property provider public query read redacted
    replace request resource response result sample secret server service session setting source state static
    storage string system table test text time token type update user value version view with word write your
""".split()

# Value prefixes: an assignment, a URL username, or the separator after a word, an option or an XML tag.
_ASSIGNMENT_PATTERN = r"[=:][=>]?+[ \t]{0,24}+[\x22\x27]?+"
_URL_USER_PATTERN = r"://[^\s/:@]{0,32}+:"
_MENTION_PATTERN = r"[ >](?:is )?+[\x22\x27]?+"
_VALUE_PREFIX_PATTERN = (
    f"^(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN}|{_MENTION_PATTERN})"
)
_PASSWORD_KEYWORD_PATTERN = r"(?i:password|passwd|passphrase|pwd)"
# PEM blocks and URL components are matched separately, and a value ends before the next URL query parameter.
_VALUE_PATTERN = (
    r"(?!-----BEGIN|[\w+:]{0,32}+//(?<=://))"
    r"(?:(?!&(?:amp;)?[\w.-]{1,40}+=)[!-~&&[^\x22\x27`,;<>(){}\[\]]]){6,}+"
)
# A quoted password may contain the delimiters that terminate other values.
_QUOTED_PASSWORD_PATTERN = rf"(?<=[\x22\x27])(?<={_PASSWORD_KEYWORD_PATTERN}\W{{1,30}})[!-~&&[^\x22\x27]]{{6,128}}+(?=[\x22\x27])"
_PEM_LABEL_PATTERN = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BLOCK_PATTERN = (
    rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:(?:\s|\\[rn])++[\w-]{{1,20}}+: [^\n\\]{{0,200}}+){{0,8}}+"
    # A truncated block ends at its last long run of Base64.
    rf"(?:[A-Za-z0-9+/=\s\\]*+-----END {_PEM_LABEL_PATTERN}|(?:[\s\\]*+[A-Za-z0-9+/=]{{16,}}+)++)"
)
_CANDIDATE_PATTERN = "|".join(
    [
        _PEM_BLOCK_PATTERN,
        _URL_USER_PATTERN + r"[!-~&&[^\x22\x27/?#]]{3,128}(?=@)",
        f"{_ASSIGNMENT_PATTERN}(?:{_QUOTED_PASSWORD_PATTERN}|{_VALUE_PATTERN})",
        f"(?=[ >])(?<=[deDE])(?<={_PASSWORD_KEYWORD_PATTERN}){_MENTION_PATTERN}(?![=:])(?:{_QUOTED_PASSWORD_PATTERN}|{_VALUE_PATTERN})",
        r"[\w+/-]{16,}+(?:\.[\w+/-]{16,}+){0,2}(?:={1,2}+(?![\w\x22\x27>+/-]))?",
    ]
)
# Key prefixes used by well-known services.
_KEY_PREFIX_PATTERN = r"^(-----BEGIN|A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ)"
_CREDENTIAL_KEYWORD_PATTERN = r"(token|secret|key|pass(word|wd|phrase)?|pwd|credentials?|auth(orization)?|bearer|basic)"
_NON_SECRET_KEYWORD_PATTERN = r"(commit|sha-?\d*|md5|hash|checksum|digest|etag|integrity|revision|version|base64|uuid|\bid|_id)"
_TRAILING_SEPARATOR_PATTERN = r"(\W{1,3}is)?( *+[^\w ]){0,5}+ *+$"


@dataclass(frozen=True)
class SecretForest:
    """A random forest: `trees` as SQL over the feature array `f`, each voting 0 or 1, and the training `dictionary`."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, finding: str) -> str:
        """Return SQL for the fraction of trees that flag a struct (`value`, `before`, `after`, `path`) as a secret."""
        votes = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote)"
        return let(
            f"{votes} / {len(self.trees)}",
            f=_build_features_sql(finding, self.dictionary),
        )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 10,
    max_examples: int = 50_000,
    seed: int = 0,
) -> SecretForest:
    """Train on labelled findings: `value`, its `before` and `after` context, the file `path`, and `is_secret`.

    Samples at most `max_examples` findings by hash. Rows with a null label are ignored, and other nulls are
    treated as empty strings. With no training examples, the forest classifies every candidate as a credential.
    """
    if not all(word.isalnum() for word in dictionary):
        raise ValueError("dictionary words must consist of letters and digits")
    fields_sql = ", ".join(
        f"coalesce({name}, '') AS {name}"
        for name in ("value", "before", "after", "path")
    )
    training_df = (
        findings.where("is_secret IS NOT NULL")
        .selectExpr(
            f"struct({fields_sql}) AS finding",
            "CAST(CAST(is_secret AS INT) AS DOUBLE) AS label",
        )
        .orderBy(F.xxhash64("finding", "label"))
        .limit(max_examples)
        .select(
            array_to_vector(F.expr(_build_features_sql("finding", dictionary))).alias(
                "features"
            ),
            "label",
        )
        .withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
        .cache()
    )
    try:
        if not training_df.count():
            return SecretForest(("1",), tuple(dictionary))
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(training_df)
    finally:
        training_df.unpersist()
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretForest(tuple(trees), tuple(dictionary))


def scan_text(
    forest: SecretForest,
    text: str = "text",
    path: str = "source",
    threshold: float = 0.5,
) -> Column:
    """Scan the `text` column for secrets, taking file paths from the `path` column. Return a struct of:

    - `n_candidates`: the number of regex matches;
    - `secrets`: `start` (0-based) and `length` in characters, and `score`, for matches scoring at least `threshold`;
    - `redacted`: the text with each secret replaced by `[SECRET]`.

    The full text is scanned in roughly linear time. A null text has no candidates and stays null,
    and a null path is treated as an empty string.
    """
    text_sql = f"coalesce({quoted(text)}, '')"
    # A long name such as DATABASE_PASSWORD is itself a match, so the preceding context includes the previous match.
    before = f"right(concat(coalesce(get(_matches, _i - 1), ''), _gaps[_i], _leads[_i]), {CONTEXT_CHARS})"
    finding = f"""struct(_value AS value, {before} AS before, left(_gaps[_i + 1], {CONTEXT_CHARS}) AS after,
        coalesce(CAST({quoted(path)} AS STRING), '') AS path)"""
    span = "struct(_ends[_i] - length(_value) AS start, length(_value) AS length, _scores[_i] AS score)"
    redacted_segment = f"concat(_gaps[_i], _leads[_i], IF(_scores[_i] >= {threshold}, '{REDACTED}', _value))"
    scored_result = let(
        f"""struct(size(_matches) AS n_candidates,
            filter(transform(_values, (_value, _i) -> {span}), _span -> _span.score >= {threshold}) AS secrets,
            array_join(transform(_values, (_value, _i) -> {redacted_segment}), '') || element_at(_gaps, -1) AS redacted)""",
        _gaps=f"split({text_sql}, r'{_CANDIDATE_PATTERN}')",
        _leads=f"transform(_matches, _match -> regexp_extract(_match, r'{_VALUE_PREFIX_PATTERN}', 0))",
        _values="zip_with(_matches, _leads, (_match, _lead) -> substring(_match, length(_lead) + 1))",
        _scores=f"transform(_values, (_value, _i) -> {let(forest.score('_finding'), _finding=finding)})",
        _ends=running_totals(
            "transform(_matches, (_match, _i) -> length(_gaps[_i]) + length(_match))"
        ),
    )
    no_match_result = (
        f"struct(0 AS n_candidates, array() AS secrets, {quoted(text)} AS redacted)"
    )
    matches = f"regexp_extract_all({text_sql}, r'{_CANDIDATE_PATTERN}', 0)"
    return F.expr(
        let(
            f"IF(size(_matches) > 0, {scored_result}, {no_match_result})",
            _matches=matches,
        )
    )


def find_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `n_secrets` and the `scan_text` fields for each row of `docs`.

    Duplicate rows are preserved, and empty input gives empty output. Only `doc_id`, `text` and `path` are read.
    """
    scanned_df = docs.select(
        "doc_id", F.inline(F.array(scan_text(forest, "text", path, threshold)))
    )
    return scanned_df.selectExpr(
        "doc_id", "n_candidates", "size(secrets) AS n_secrets", "secrets", "redacted"
    )


def redact_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Redact credentials in `text`, preserving all rows and columns and updating `n_chars` if present."""
    redacted = F.explode(
        F.array(scan_text(forest, "text", path, threshold)["redacted"])
    )
    doc = F.col("doc").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            F.expr("IF(redacted <=> doc.text, doc.n_chars, length(redacted))"),
        )
    return (
        docs.select(F.struct("*").alias("doc"), redacted.alias("redacted"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _build_features_sql(finding: str, dictionary: Sequence[str]) -> str:
    value, before, after, path = (
        f"{finding}.{name}" for name in ("value", "before", "after", "path")
    )
    length = f"greatest(length({value}), 1)"
    dictionary_pattern = "|".join(
        sorted(dictionary, key=lambda word: (-len(word), word))
    )

    def match_rate(pattern: str) -> str:
        return f"regexp_count({value}, r'{pattern}') / {length}"

    def coverage(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, r'{pattern}', '')) / {length}"

    def has_match(text: str, pattern: str) -> str:
        return f"IF({text} RLIKE r'{pattern}', 1, 0)"

    format_features = [
        length,
        coverage("[0-9]+"),
        coverage("[A-Z]+"),
        coverage("[^A-Za-z0-9]+"),
        has_match(value, _KEY_PREFIX_PATTERN),
    ]
    transition_features = [
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate(r"(.)(?=\1)"),
    ]
    vocab_features = [coverage(f"(?i){dictionary_pattern}"), coverage("[0-9a-fA-F-]+")]
    path_features = [
        has_match(
            path,
            r"(?i)\.env|config|settings|secret|credential|\.(ya?ml|ini|toml|tf|pem)$",
        ),
        has_match(path, r"(?i)test|example|sample|fixture|docs?/|\.(md|lock|sum)$"),
    ]
    context_features = [
        has_match(
            before,
            f"(?i){_CREDENTIAL_KEYWORD_PATTERN}{_TRAILING_SEPARATOR_PATTERN}|{_URL_USER_PATTERN}$",
        ),
        has_match(before, f"(?i){_CREDENTIAL_KEYWORD_PATTERN}"),
        has_match(
            before, f"(?i){_NON_SECRET_KEYWORD_PATTERN}{_TRAILING_SEPARATOR_PATTERN}"
        ),
        has_match(before, f"{_ASSIGNMENT_PATTERN}$"),
        has_match(after, "(?i)example|placeholder|dummy|replace"),
        has_match(before, r"(://|www\.)[^\s:]*+$|[?&][\w.;-]++=$"),
        has_match(f"concat({before}, {value})", "(?i)hooks?[./]"),
    ]
    return f"CAST(array({', '.join(format_features + transition_features + vocab_features + path_features + context_features)}) AS ARRAY<DOUBLE>)"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's `toDebugString` lines to SQL. Each split is `If`, the left subtree, `Else`, the right one."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(f[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"

"""Candidate secret extraction, and features for separating real secrets from false positives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.expressions import (
    regex_alternation,
    split_on_matches,
    locate_matches,
    contains_any_word,
)

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY_WORDS = """
    access account admin api application auth base build cache change class client code config
    connection content create data default demo dummy element environ error event example factory
    fake field file form function get handler hash header here index input insert item key list
    local login manager message method model module name none null number object option pass
    password placeholder private process public read redacted replace request required response
    result sample secret server service session set settings state store string system table test
    text time token type undefined update user value version view word write your
""".split()

# Keywords in the surrounding text or file path that suggest what a value is.
CREDENTIAL_KEYWORDS = (
    "password passwd pwd secret token key apikey bearer authorization credential"
)
IDENTIFIER_KEYWORDS = (
    "commit sha md hash checksum digest etag id uuid integrity base http https"
)
SAMPLE_PATH_KEYWORDS = (
    "test tests spec fixtures mock docs example examples sample readme md lock"
)
CONFIG_PATH_KEYWORDS = (
    "env config settings credentials deploy production yml yaml ini properties"
)

# Publicly documented access token formats for common providers.
_PROVIDER_TOKEN_PATTERN = (
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b"
    r"|(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}+)"
)
_JWT_PATTERN = r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"
_CREDENTIAL_NAME_PATTERN = (
    "(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private|auth)[_-]?key)"
)
_ASSIGNMENT_PATTERN = (
    rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]{{0,8}}+[:=][ \t]{{0,8}}+["']?+"""
)
_TOKEN_CHAR_PATTERN = r"[\w+-]"

# (prefix pattern, value pattern) for each kind of secret, ordered from most to least specific.
PATTERNS = {
    "private_key": (
        "",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]{16,}+)++",
    ),
    "provider_token": ("", rf"(?=[Agxsr])(?<![\w-]){_PROVIDER_TOKEN_PATTERN}"),
    "web_token": ("", rf"(?=eyJ)(?<![\w-]){_JWT_PATTERN}"),
    "url_password": (r"://[^\s:/@]{1,64}+:", r"[^\s/@]{4,}+(?=@)"),
    "assignment": (_ASSIGNMENT_PATTERN, r"""[^\s"',;()&]{6,}+"""),
    "random_string": (
        "",
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{20}})[A-Za-z_+-]*+[0-9]{_TOKEN_CHAR_PATTERN}*+",
    ),
}


def find_secret_candidates(
    docs: DataFrame, path: Column, keep: Sequence[str | Column]
) -> DataFrame:
    """Return one row per pattern match in ``text`` (see ``locate_matches``), with its ``path``.

    A value that matches several patterns produces one row per pattern.
    """
    text = F.col("text")
    splits = [
        split_on_matches(text, kind, prefix + value)
        for kind, (prefix, value) in PATTERNS.items()
    ]
    path_or_empty = F.coalesce(path.cast("string"), F.lit("")).alias("path")
    matches = docs.select(
        *keep, path_or_empty, F.inline(locate_matches(F.array(*splits)))
    )
    prefix_pattern = "|".join(prefix for prefix, _ in PATTERNS.values() if prefix)
    prefix = F.regexp_extract("value", f"^(?:{prefix_pattern})", 0)
    return matches.withColumns(
        {
            "start": F.col("start") + F.length(prefix),
            "value": F.substr("value", F.length(prefix) + 1),
            "before": F.concat("before", prefix),
        }
    )


def features() -> dict[str, Column]:
    """Return numeric feature columns derived from a finding's value, surrounding text and path."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    left_context = F.right(before, F.lit(24))

    def char_fraction(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    feature_columns = {
        "length": length,
        "digit_share": char_fraction("[0-9]"),
        "capital_share": char_fraction("[A-Z]"),
        "symbol_share": char_fraction("[^A-Za-z0-9]"),
        "class_transitions": match_rate(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "repeat_transitions": match_rate(r"(.)(?=\1)"),
        "spoken_transitions": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "dictionary_coverage": char_fraction(
            f"(?i){regex_alternation(DICTIONARY_WORDS)}"
        ),
        "known_format": value.rlike(
            f"^(?:{_PROVIDER_TOKEN_PATTERN}|{_JWT_PATTERN}|-----BEGIN)"
        ),
        "assigned": before.rlike(rf"(?:{_ASSIGNMENT_PATTERN}|://[^\s/]+:)$"),
        "credential_before": contains_any_word(left_context, CREDENTIAL_KEYWORDS),
        "identifier_before": contains_any_word(left_context, IDENTIFIER_KEYWORDS)
        | before.endswith("/"),
        "code_after": after.rlike(r"^[(\[]"),
        "sample_path": contains_any_word(path, SAMPLE_PATH_KEYWORDS),
        "config_path": contains_any_word(path, CONFIG_PATH_KEYWORDS),
    }
    return {name: column.cast("double") for name, column in feature_columns.items()}

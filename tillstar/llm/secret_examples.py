"""Synthetic training data for the secret scanner, for use until you have reviewed findings.

No value is a real secret: each is derived from a hash of its row id or sampled from fixed lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.expressions import ascii_lower, case_when
from tillstar.llm.secret_features import DICTIONARY_WORDS, find_secret_candidates

# Templates for the contexts in which a value can appear, with %s as the value.
_CREDENTIAL_TEMPLATES = [
    "password=%s",
    "db_password: %s",
    'passwd = "%s"',
    'token = "%s"',
    "access_token=%s",
    '"client_secret": "%s",',
    "export API_KEY=%s",
    "SECRET_KEY = '%s'",
    "postgres://app:%s@db.example.com/shop",
]
_AUTH_TEMPLATES = [
    "Authorization: Bearer %s",
    "the api key is %s",
    "login with token %s",
    "--secret %s",
]
_IDENTIFIER_TEMPLATES = [
    "commit %s",
    "sha256: %s",
    'checksum = "%s"',
    "md5 %s",
    'etag: "%s"',
    "request_id=%s",
    "https://example.com/files/%s",
    'integrity="sha384-%s"',
    "data:image/png;base64,%s",
    "%s",
]
_GENERIC_TEMPLATES = ["%s", "%s", "%s", "use %s", '"%s"', "id: %s", "key=%s"]

_PLACEHOLDERS = """
    changeme password123 your_api_key_here xxxxxxxxxxxxxxxx ******** <your-token> ${DB_PASSWORD}
    $ACCESS_TOKEN {{secret_value}} os.environ.get config.password getPassword REDACTED undefined
    insert-secret-here example_token_1234 0000000000000000 required settings.SECRET_KEY
""".split()
_FILLER_WORDS = "the of and to in is for with on this server config set run then see our new".split()
_PATHS = [
    "",
    "",
    "",
    "web",
    "src/app.py",
    ".env",
    "config/production.yml",
    "deploy/run.sh",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
]


def generate_example_findings(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate about ``num_rows`` ``find_secret_candidates`` rows, labelled with ``is_secret``."""
    words = [_random_choice(DICTIONARY_WORDS, f"word {index}") for index in range(4)]
    hexadecimal = _random_hex(_random_int("length", 16, 65))
    alphanumeric = _random_alphanumeric(_random_int("length", 12, 65))
    uppercase_suffix = F.left(
        F.regexp_replace(_random_alphanumeric(F.lit(120)), "[a-z]", ""), F.lit(16)
    )
    provider_key = F.when(
        _random_int("provider", 0, 2) == 0, F.concat(F.lit("AKIA"), uppercase_suffix)
    ).otherwise(
        F.concat(
            _random_choice(["ghp_", "sk_live_", "xoxb-", "AIza"], "prefix"),
            _random_alphanumeric(F.lit(36)),
        )
    )
    placeholder_key = F.when(
        _random_int("provider", 0, 2) == 0, F.rpad(F.lit("AKIA"), 20, "X")
    ).otherwise(
        F.rpad(
            _random_choice(["ghp_", "sk_live_"], "prefix"),
            40,
            _random_choice(["x", "0", "example"], "filler"),
        )
    )
    jwt = F.format_string(
        "eyJ%s.eyJ%s.%s", alphanumeric, F.reverse(alphanumeric), uppercase_suffix
    )
    private_key = F.concat(
        F.lit("-----BEGIN PRIVATE KEY-----\n"), _random_alphanumeric(F.lit(120))
    )
    uuid = F.regexp_replace(
        _random_hex(F.lit(32)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    password = F.concat(
        words[0],
        _random_choice(["!", "#", "_"], "sign"),
        _random_alphanumeric(_random_int("length", 6, 10)),
    )
    identifier = F.concat(
        F.array_join(F.array(*words), "_"), _random_int("suffix", 1, 100)
    )
    scenarios = [
        (True, hexadecimal, _CREDENTIAL_TEMPLATES + _AUTH_TEMPLATES),
        (True, alphanumeric, _CREDENTIAL_TEMPLATES + _AUTH_TEMPLATES),
        (True, ascii_lower(alphanumeric), _CREDENTIAL_TEMPLATES),
        (True, password, _CREDENTIAL_TEMPLATES),
        (True, provider_key, _GENERIC_TEMPLATES),
        (
            True,
            F.when(_random_int("form", 0, 2) == 0, jwt).otherwise(private_key),
            _GENERIC_TEMPLATES,
        ),
        (False, hexadecimal, _IDENTIFIER_TEMPLATES),
        (False, alphanumeric, _IDENTIFIER_TEMPLATES),
        (False, uuid, _IDENTIFIER_TEMPLATES),
        (False, identifier, _GENERIC_TEMPLATES + _CREDENTIAL_TEMPLATES),
        (False, _random_choice(_PLACEHOLDERS, "placeholder"), _CREDENTIAL_TEMPLATES),
        (False, words[0], _CREDENTIAL_TEMPLATES),
        (False, placeholder_key, _GENERIC_TEMPLATES + _CREDENTIAL_TEMPLATES),
    ]
    scenario_index = F.col("id") % len(scenarios)
    lines = {
        index: F.printf(_random_choice(templates, "setting"), value)
        for index, (_, value, templates) in enumerate(scenarios)
    }
    is_secret = F.get(
        F.lit([label for label, _, _ in scenarios]), scenario_index.cast("int")
    )
    # Sample files mostly contain placeholders, but real secrets leak there too.
    use_sample_path = _random_int("place", 0, 10) < F.when(is_secret, 1).otherwise(3)
    path = F.when(use_sample_path, _random_choice(_SAMPLE_PATHS, "path")).otherwise(
        _random_choice(_PATHS, "path")
    )
    texts = spark.range(num_rows, numPartitions=1).select(
        is_secret.alias("is_secret"),
        F.concat_ws(
            " ",
            _random_text("before"),
            case_when(scenario_index, lines),
            _random_text("after"),
        ).alias("text"),
        path.alias("path"),
    )
    return find_secret_candidates(texts, F.col("path"), keep=["is_secret"])


def _random_int(salt: str, low: int, high: int) -> Column:
    return (low + F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low))).cast("int")


def _random_choice(options: list[str], salt: str) -> Column:
    return F.get(
        F.split(F.lit("\t".join(options)), "\t"), _random_int(salt, 0, len(options))
    )


def _random_text(salt: str) -> Column:
    words = F.array(
        *[_random_choice(_FILLER_WORDS, f"{salt} {index}") for index in range(4)]
    )
    return F.array_join(F.slice(words, 1, _random_int(salt, 0, 5)), " ")


def _random_hex(length: Column, salt: str = "") -> Column:
    return F.left(
        F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 512), length
    )


def _random_alphanumeric(length: Column) -> Column:
    random_bytes = F.unhex(
        F.concat(_random_hex(F.lit(128), "first"), _random_hex(F.lit(128), "second"))
    )
    return F.left(F.regexp_replace(F.base64(random_bytes), "[^A-Za-z0-9]", ""), length)

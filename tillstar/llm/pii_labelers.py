"""Candidate PII span detection and the labelers that vote on the candidates.

Patterns use possessive quantifiers and only match from the start of a run of their characters. They
find the same matches as the plain forms, but in linear time and without deep recursion on long runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.llm.expressions import (
    regex_alternation,
    case_when,
    split_on_matches,
    bind_once,
    locate_matches,
    contains_any_word,
)
from tillstar.llm.gazetteers import GIVEN_NAMES

# Common family names that rarely occur as ordinary words.
FAMILY_NAMES = """
    anderson chen clark davis dubois fernandez fischer garcia gonzalez harris hernandez jackson
    johnson jones khan kim kumar lee lewis lopez martin martinez meyer miller moore müller nguyen
    novak patel perez robinson rodriguez rossi sanchez schmidt schneider silva singh smith taylor
    thompson wang weber williams wilson wright zhang
"""
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Square Terrace"
)
MAIL_PROVIDERS = "gmail yahoo hotmail outlook icloud aol proton gmx"

# Words indicating that a capitalised phrase names an organisation, a place or a document.
NON_PII_WORDS = """
    act agency airport association avenue bank bridge center centre church city college commons
    company corporation council county department foundation group hall hospital hotel inc institute
    island lake library licence license ltd museum park press prize public river road school
    software square state station street university
"""

# Words before a number indicating that it identifies a thing rather than a person.
NON_PII_CUES = (
    "version release build chapter section order invoice isbn serial sku tracking"
)


@dataclass(frozen=True)
class PiiKind:
    """The candidate pattern and supporting signals for one kind of PII.

    ``needs`` is a prefilter regex: texts that do not match it are skipped. ``typical`` matches
    formats distinctive to this kind, and ``cues`` are context words that precede such a value.
    """

    pattern: str
    needs: str
    typical: str
    cues: str


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT = "[0-9]"
_ANY, _NONE = "^", "(?!)"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"
_TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Señor Señora"
_NAME_STOPWORD_PATTERN = regex_alternation(
    f"{_TITLES} A An And Ask But Call Contact For From Hello Hi If In The To When"
)
_MAIL_CUES = "email e-mail mail mailto contact write"
_PHONE_CUES = (
    "phone telephone tel mobile cell fax call whatsapp telefon téléphone teléfono"
)

PII_KINDS = {
    "email": PiiKind(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        typical=r"\.[A-Za-z]{2,}$",
        cues=_MAIL_CUES,
    ),
    "ip": PiiKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGIT,
        _NONE,
        "ip address host client login from",
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9]){12,}+",
        needs=_DIGIT,
        typical=r"^[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?$",
        cues="card visa mastercard amex credit debit",
    ),
    "phone": PiiKind(r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, _NONE, _PHONE_CUES),
    "local_phone": PiiKind(
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        needs=_DIGIT,
        typical=r"-[0-9]{4}$",
        cues=_PHONE_CUES,
    ),
    "ssn": PiiKind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGIT,
        _NONE,
        "ssn social security",
    ),
    "iban": PiiKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        needs=_DIGIT,
        typical=_NONE,
        cues="iban account bank transfer konto",
    ),
    "birth_date": PiiKind(
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9])\b",
        needs=_DIGIT,
        typical=_NONE,
        cues="born birth birthday birthdate dob geboren",
    ),
    "address": PiiKind(
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{1,3}} {regex_alternation(STREET_WORDS)}\b",
        needs=_DIGIT,
        typical=r"\p{L}{4}$",
        cues="address live lives living reside resides ship deliver",
    ),
    "spelled_email": PiiKind(
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(]at",
        typical=_ANY,
        cues=_MAIL_CUES,
    ),
    "name": PiiKind(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_NAME_STOPWORD_PATTERN} ){_CAPITALIZED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALIZED_WORD}){{1,3}}+",
        needs=_ANY,
        typical=r" \p{Lu}\. ",
        cues=f"{_TITLES} name named contact signed sincerely regards patient",
    ),
}

# Valid spans of these kinds always count as PII, regardless of the classifier score.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")

# Assumed accuracy of each labeler before any votes are observed.
PRIOR_ACCURACY = {
    "form": 0.8,
    "validity": 0.9,
    "gazetteer": 0.8,
    "impersonal_word": 0.95,
    "cue": 0.85,
    "impersonal_cue": 0.95,
}

_CUE_CHARS = 24


def find_candidate_spans(text: Column) -> Column:
    """Return the matches of every PII kind as ``locate_matches`` spans with a ``valid`` field."""

    def split_by_kind(has_digit: Column) -> Column:
        def passes_prefilter(kind: PiiKind) -> Column:
            return has_digit if kind.needs == _DIGIT else text.rlike(kind.needs)

        splits = [
            F.when(passes_prefilter(k), split_on_matches(text, n, k.pattern))
            for n, k in PII_KINDS.items()
        ]
        return F.array(*splits)

    spans = locate_matches(bind_once(text.rlike(_DIGIT), split_by_kind))
    return F.transform(spans, lambda span: span.withField("valid", _is_valid(span)))


def is_rule_based_pii(span: Column) -> Column:
    """Check whether a candidate is PII by rule alone. Card numbers need at least 16 digits."""
    meets_min_length = (span["kind"] != "card") | (
        F.length(_extract_digits(span["value"])) >= 16
    )
    return (
        span["kind"].isin(*RULE_BASED_KINDS)
        & F.coalesce(span["valid"], F.lit(True))
        & meets_min_length
    )


def labeler_votes(span: Column) -> list[Column]:
    """Return the votes in ``PRIOR_ACCURACY`` order: 1 (PII), -1 (not PII) or 0 (abstain)."""
    kind, value = span["kind"], span["value"]
    left_context = F.right(span["before"], F.lit(_CUE_CHARS))
    gazetteer_matches = {
        "name": contains_any_word(F.substring_index(value, " ", 1), GIVEN_NAMES)
        | contains_any_word(F.substring_index(value, " ", -1), FAMILY_NAMES),
        "email": contains_any_word(value, MAIL_PROVIDERS),
        "spelled_email": contains_any_word(value, MAIL_PROVIDERS),
    }
    has_typical_format = case_when(
        kind, {name: value.rlike(spec.typical) for name, spec in PII_KINDS.items()}
    )
    has_cue = case_when(
        kind,
        {
            name: contains_any_word(left_context, spec.cues)
            for name, spec in PII_KINDS.items()
        },
    )
    votes = {
        "form": has_typical_format.cast("int"),
        "validity": case_when(span["valid"], {True: 1, False: -1}, 0),
        "gazetteer": case_when(kind, gazetteer_matches, False).cast("int"),
        "impersonal_word": -(
            (kind == "name") & contains_any_word(value, NON_PII_WORDS)
        ).cast("int"),
        "cue": has_cue.cast("int"),
        "impersonal_cue": -(
            (kind != "name") & contains_any_word(left_context, NON_PII_CUES)
        ).cast("int"),
    }
    return [votes[labeler] for labeler in PRIOR_ACCURACY]


def span_features(span: Column) -> list[Column]:
    """Return context features that no labeler uses, to help the classifier generalise."""
    return [
        span["before"].rlike(r":\s*$").cast("int"),
        span["before"].rlike(r"(?:^|[.!?\n])\s*$").cast("int"),
        span["after"].rlike(r"^[\p{L}\p{N}_]").cast("int"),
    ]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(span: Column) -> Column:
    """Run the range or checksum validation for the span's kind. Return null if it has none."""
    value = span["value"]
    digits = _extract_digits(span["value"])
    checks = {
        "ip": value.rlike(r"^(?:(?>0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\b)\.?){4}$"),
        "card": F.length(digits).between(13, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
        "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        "iban": _passes_mod_97(F.replace(value, F.lit(" "))),
    }
    return case_when(span["kind"], checks)


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1

"""PII detection rules: the regex detectors that propose candidate spans, and the labelers that vote on them.

Labelers are column expressions over a candidate's ``kind``, its ``value``, and the text ``before`` and ``after`` it. A
labeler votes 1 for PII, -1 for not PII, or 0 to abstain.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names, street types, organisation and place keywords, top-level domains, card issuer
# prefixes, calling codes, and countries that use IBANs.
_GIVEN_NAMES = """
    adam ahmed alice amanda ana andrea andreas andrew anna anne anthony antonio barbara bob brian camille carlos carmen
    carol charles chloe chris christopher claire daniel david diego elena elizabeth emily emma eric eva fatima francisco
    frank george hannah hans helen isabel jack jacques james jan jane javier jean jennifer jessica john jorge jose josé
    joseph juan julia julie jürgen karen karl kevin klaus laura linda lisa louis lucas lucía luis manuel margaret maria
    maría marie mark martin mary matthew michael michel miguel mohammed monika nancy nathalie nicolas oliver olivia
    pablo patricia paul pedro peter philippe pierre priya richard robert sabine sandra sarah sofia sophie stefan steven
    susan thomas ursula wei william wolfgang
""".split()
_STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Way".split()
_PUBLIC_WORDS = """
    airport bank bridge church city college company corporation foundation hospital hotel inc institute library licence
    license ltd museum park prize public river school station street university
""".split()
_TOP_LEVEL_DOMAINS = (
    "com org net edu gov io info de fr es uk it nl ch at ca au eu".split()
)
_CARD_PREFIXES = "4 5[1-5] 2[2-7] 3[04-8] 6011 62 64 65".split()
_CALLING_CODES = "1 7 2[07] 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]".split()
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()

# Words that precede a name, context cues for each kind of PII, and negative cues that indicate a non-PII value.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Sr Sra Dear Hello Hi Contact Call Ask Thanks".split()
_CUES = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|host|client|logged in|connected",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "tel|telephone|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives|living|resides|ship to|deliver to|adresse|dirección",
    "name": "|".join(
        [*_TITLES, "name", "signed", "regards", "sincerely", "patient", "customer"]
    ),
}
_NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|sku|part|item|ticket|tracking|section|chapter|ref"

KINDS = tuple(_CUES)
BASE_KINDS = KINDS[:4]


class SpanFinder(NamedTuple):
    """A regex detector for one kind of PII. It runs only on texts that match the cheap prefilter regex ``clue``."""

    kind: str
    clue: str
    pattern: str
    is_base: bool = False


# Repeated groups are possessive, and matching is attempted only at the start of a character run. This does not change
# the matches, but it keeps Java's regex engine linear and avoids stack overflows on long runs.
_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_SPELLED_AT = r"[\[(](?i:at)[\])]"
_SPELLED_DOT = r"[\[(](?i:dot)[\])]"
_WORD = r"\p{Lu}\p{Ll}++"
PII_DETECTORS = (
    SpanFinder(
        "email", "@", rf"{_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True
    ),
    SpanFinder("ip", r"\d", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    SpanFinder("card", r"\d", r"[0-9](?:[ -]?[0-9])++", True),
    SpanFinder("phone", r"\d", r"\+[0-9][ ().0-9-]+[0-9]", True),
    SpanFinder(
        "email",
        _SPELLED_AT,
        rf"{_LOCAL_PART} ?{_SPELLED_AT} ?[\w-]++(?:(?: ?{_SPELLED_DOT} ?|\.)[\w-]++)++",
    ),
    SpanFinder(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){3,7}(?![\w:])"
    ),
    SpanFinder(
        "phone",
        r"\d",
        r"(?=[(\d])(?<![\d+])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?!\d)",
    ),
    SpanFinder("national_id", r"\d", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    SpanFinder("iban", r"\d", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
    SpanFinder(
        "birth_date",
        r"\d",
        r"(?=\d)(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
    ),
    SpanFinder(
        "address",
        r"\d",
        rf"(?<!\d)\d{{1,5}} (?:{_WORD} ){{1,3}}(?:{'|'.join(_STREET_TYPES)})\b",
    ),
    SpanFinder(
        "name",
        r" \p{Lu}(?<=\p{Ll}..)",
        rf"(?=\p{{Lu}})(?!(?:{'|'.join(_TITLES)}) ){_WORD}(?: {_WORD}){{1,2}}",
    ),
)


def _case_by_kind(default: object = None, **cases: Column) -> Column:
    (kind, first_case), *other_cases = cases.items()
    case_expr = F.when(F.col("kind") == kind, first_case)
    for kind, case in other_cases:
        case_expr = case_expr.when(F.col("kind") == kind, case)
    return case_expr.otherwise(default)


def _to_vote(verdict: Column) -> Column:
    return F.when(verdict, 1).when(~verdict, -1).otherwise(0)


def _matches(pattern: str) -> Column:
    return F.col("value").rlike(pattern)


def _verdict_when(condition: Column, verdict: bool = True) -> Column:
    return F.when(condition, verdict)


def _extract_digits() -> Column:
    return F.regexp_replace("value", r"\D", "")


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse("value"), F.lit(r"\d"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.concat(F.substr("value", F.lit(5)), F.left("value", F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


def is_valid() -> Column:
    """Return whether a candidate passes the checksum or format validation for its kind, or null if none applies."""
    digit_count = F.length(_extract_digits())
    octets_in_range = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return _case_by_kind(
        email=_verdict_when(F.col("value").contains("@")),
        ip=F.when(F.col("value").contains("."), octets_in_range).otherwise(
            _matches("::|(:.+){7}")
        ),
        card=F.when(digit_count.between(14, 19), _passes_luhn()).otherwise(False),
        phone=F.when(F.col("value").startswith("+"), digit_count.between(10, 15)),
        national_id=~_matches("^(000|666|9)|-00-|0000$"),
        iban=_passes_mod_97(),
    )


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by ``<family>_<name>``. Candidates must have a ``valid`` column."""
    has_typical_format = _case_by_kind(
        email=_verdict_when(_matches(r"^[A-Za-z].*[A-Za-z]{2}$")),
        ip=~_matches(r"(^|\.)0\d"),
        card=_matches(r"^(\d{14,19}|\d{4}([ -]\d{3,6}){2,4})$"),
        phone=_verdict_when(
            _matches(r"^(\+\d{1,3}[ .-]?)?\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]?\d{4}$")
        ),
        address=_verdict_when(_matches(r"^[1-9]")),
    )
    is_placeholder = _matches(
        r"^\D*+(\d)(?:\D|\1)*+$|^123\W?45\W?6\W?789|^(\p{L}++) \2\b"
    )
    matches_gazetteer = _case_by_kind(
        email=_verdict_when(
            _matches(rf"(?i)\W{_regex_alternation(_TOP_LEVEL_DOMAINS)}$")
        ),
        card=_matches(rf"^{_regex_alternation(_CARD_PREFIXES)}.{{10}}"),
        phone=_verdict_when(_matches(rf"^\+{_regex_alternation(_CALLING_CODES)}")),
        iban=_matches(f"^{_regex_alternation(_IBAN_COUNTRIES)}"),
        address=_matches(f" {_regex_alternation(_STREET_TYPES)}$"),
        name=F.lower(F.substring_index("value", " ", 1)).isin(_GIVEN_NAMES),
    )
    is_public = _case_by_kind(
        False,
        email=_matches(r"(?i)^(no-?reply|info|support|sales|admin|webmaster)\b"),
        ip=_matches(r"^(0|127|255)\."),
        phone=_matches(r"^(\+1\W*)?\(?8(00|33|44|55|66|77|88)"),
        name=_matches(rf"(?i)\b{_regex_alternation(_PUBLIC_WORDS)}\b"),
    )
    before, after = F.col("before"), F.col("after")
    proximity_pattern = r"(\W+\w{1,6}){0,3}\W*$"
    has_cue = _case_by_kind(
        **{
            kind: before.rlike(rf"(?iu)\b({cue})\b{proximity_pattern}")
            for kind, cue in _CUES.items()
        }
    )
    has_negative_cue = before.rlike(
        rf"(?i)\b({_NEGATIVE_CUES})(\W+(no|number|id))?\W*$"
    )
    cue_verdict = (
        _verdict_when(has_negative_cue, False)
        .when(has_cue, True)
        .when(F.col("kind") == "birth_date", False)
    )
    is_inside_code = before.rlike(r"[\w/=#]\z") | after.rlike(r"^[\w/%]")
    return {
        "regex_form": _to_vote(has_typical_format),
        "regex_checksum": _to_vote(F.col("valid")),
        "regex_filler": _to_vote(_verdict_when(is_placeholder, False)),
        "gazetteer_known": _to_vote(matches_gazetteer),
        "gazetteer_public": _to_vote(_verdict_when(is_public, False)),
        "context_cue": _to_vote(cue_verdict),
        "context_code": _to_vote(
            _verdict_when(has_negative_cue | is_inside_code, False)
        ),
    }

"""PII types and the weak-supervision labeling functions that vote on candidate matches.

Each labeling function reads a candidate's ``kind``, ``value`` and preceding text (``before``).
Each family (regex, gazetteer, context) has one positive and one negative labeling function.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Claire|Daniel|David|Elizabeth|"
    "Emily|Emma|Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Lucía|"
    "Maria|María|Marie|Mary|Michael|Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|"
    "Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Wei|William|Yuki"
)
IMPERSONAL_WORDS = (
    "Airport|Avenue|Bank|City|College|Company|Corporation|Department|Foundation|Hospital|Institute|"
    "Kingdom|Licence|License|Museum|Park|Public|Republic|River|School|States|Street|University"
)
TITLES = "Dear|Dr|Frau|Herr|Hi|Madame|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Way"
)
MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|protonmail|web|yahoo"
)
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|[sr]k[-_]|xox[abp]-"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[047]|6011|62|65"
CALLING_CODES = "1|7|3[1-49]|4[1-9]|5[25]|61|8[126]|91"
BANK_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"

# Context keywords that indicate a phone number or a non-PII identifier, respectively.
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
IDENTIFIER_CUES = (
    "build|checksum|commit|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|version"
)

_OCTET_PATTERN = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_PATTERN = (
    r"^([0-9]{4}[-./][0-9]{2}[-./][0-9]{2}|[0-9]{2}[-./][0-9]{2}[-./][0-9]{4})"
)

Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII.

    Attributes:
        pattern: regex that extracts leftmost, non-overlapping candidates. Patterns match only at
            the start of a run of their characters and never backtrack into a repeated group, so
            they take linear time and constant stack space on any input.
        needs: cheaper prefilter regex; a text that does not match it has no candidates.
        well_formed: strict format validator.
        is_base: whether format validation alone decides, regardless of the classifier.
        lookalike, known, impersonal: value regexes used by the other labeling functions.
        cues: context keywords that precede a value of this kind.
        widens: the base kind that this kind relaxes and is reported as.
        overlapping: whether a candidate may start inside another.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    well_formed: Rule | None = None
    is_base: bool = False
    lookalike: str | None = None
    known: str | None = None
    impersonal: str | None = None
    cues: str | None = None
    widens: str | None = None
    overlapping: bool = False


def _make_regex_rule(pattern: str) -> Rule:
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _make_digit_count_rule(fewest: int, max_digits: int) -> Rule:
    return lambda value: F.length(_extract_digits(value)).between(fewest, max_digits)


def _is_card_number(value: Column, fewest: int = 16) -> Column:
    """Check that the value has ``fewest`` to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        _make_digit_count_rule(fewest, 19)(value), checksum % 10 == 0
    ).otherwise(False)


_CORE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        well_formed=_make_regex_rule("@"),
        is_base=True,
        known=rf"@({MAIL_PROVIDERS})\.",
        impersonal="^(admin|info|no-?reply|sales|support)@",
        cues="contact|correo|courriel|e-?mail|mailto|write",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_make_regex_rule(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"),
        is_base=True,
        lookalike=r"^[0-9](\.[0-9]){3}$",
        impersonal=r"^(0|127|255)\.",
        cues="address|client|host|ip|server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        well_formed=_is_card_number,
        is_base=True,
        lookalike="^.{0,12}$",
        known=f"^({CARD_ISSUERS}).{{12}}",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=_make_digit_count_rule(8, 15),
        is_base=True,
        lookalike="^.{0,7}$",
        known=rf"^\+({CALLING_CODES})",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9A-Za-z+.(/-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![0-9A-Za-z])",
        well_formed=_make_regex_rule(
            r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$"
        ),
        lookalike=f"{_DATE_PATTERN}|^.{{0,7}}$",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        well_formed=_make_regex_rule("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
        lookalike="^(000|666|9)",
        cues="social security|ssn|taxpayer",
    ),
    PiiKind(
        "account",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        known=f"^({BANK_COUNTRIES})",
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "address",
        r"(?<![0-9A-Za-z.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        known=f" ({STREET_TYPES})\\b",
        cues="address|deliver|lives|resides|ship",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?:(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+|A[KS]IA[A-Z]{16}\b"
        r"|(?<=[=:][ \x22']{0,2})[\w+!#$%*-]{6,}+)",
        needs="[0-9=:]|A[KS]IA",
        well_formed=_make_regex_rule("^(?=.*[0-9])(?=.*[A-Za-z]).{16}|^[A-Z]{20}$"),
        lookalike="^[0-9_-]+$|^[a-z]+$|^([A-Za-z]+[-_]){3}",
        known=f"^({KEY_PREFIXES})",
        cues="bearer|clave|contraseña|key|passe|passwd|password|passwort|pwd|secret|token",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        f"(?<!{TITLES})"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
        needs="",
        lookalike=r"^(\S+) \1( |$)",
        known=f"(^| )({GIVEN_NAMES}) ",
        impersonal=f" ({IMPERSONAL_WORDS})( |$)",
        cues=f"{TITLES}|author|name|regards|signed|sincerely",
    ),
)


def _make_relaxed_kind(name: str, pattern: str, **overrides: object) -> PiiKind:
    """Derive a looser kind that reuses a base kind's labeling rules but defers to the classifier."""
    (base_kind,) = (kind for kind in _CORE_KINDS if kind.name == name)
    fields = {
        "name": f"loose_{name}",
        "pattern": pattern,
        "is_base": False,
        "widens": name,
    }
    return replace(base_kind, **fields, **overrides)


PII_KINDS = (
    *_CORE_KINDS,
    _make_relaxed_kind(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[\p{L}0-9-]++"
        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}0-9-]++)++",
        needs=r"@|[(\[]at[)\]]",
        well_formed=_make_regex_rule(r"\p{L}{2}$"),
    ),
    _make_relaxed_kind(
        "ip",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){2}\[\.\][0-9]{1,3}(?![0-9])"
        r"|(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
        needs=r"\[\.\]|:\p{XDigit}",
        well_formed=_make_regex_rule(
            rf"^{_OCTET_PATTERN}(\[?\.\]?{_OCTET_PATTERN}){{3}}$|^\w{{4}}(.*::|(:\w+){{7}}$)"
        ),
    ),
    _make_relaxed_kind(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5}"
        r"|(?:[ -][0-9]{4}){2}[ -][0-9]{1,4})(?![0-9])",
        needs="[0-9]{4}",
        well_formed=partial(_is_card_number, fewest=13),
        overlapping=True,
    ),
    _make_relaxed_kind(
        "phone",
        r"(?:\+|00(?<!\w00)(?<![0-9][ .-]00)(?=[0-9]{1,3}[ (./-]))"
        r"[1-9](?:[ ()./-]{0,2}[0-9]){7,14}(?![0-9])",
        well_formed=_make_digit_count_rule(8, 17),
    ),
)


def reported_kind() -> Column:
    return F.coalesce(
        _dispatch_by_kind(lambda kind: kind.widens and F.lit(kind.widens)), "kind"
    )


def is_base_kind() -> Column:
    return F.col("kind").isin([kind.name for kind in PII_KINDS if kind.is_base])


def build_vote_columns() -> dict[str, Column]:
    """Build a vote column per labeling function: 1 for PII, -1 for non-PII and 0 to abstain."""
    value = F.col("value")
    malformed = _dispatch_by_kind(lambda kind: kind.widens and ~kind.well_formed(value))
    lookalike = _dispatch_by_kind(
        lambda kind: kind.lookalike and value.rlike(kind.lookalike)
    )
    conditions = {
        "regex_for": _dispatch_by_kind(
            lambda kind: kind.well_formed and kind.well_formed(value)
        ),
        "regex_against": lookalike | malformed,
        "gazetteer_for": _dispatch_by_kind(
            lambda kind: kind.known and value.rlike(kind.known)
        ),
        "gazetteer_against": _dispatch_by_kind(
            lambda kind: kind.impersonal and value.rlike(kind.impersonal)
        ),
        "context_for": _dispatch_by_kind(
            lambda kind: kind.cues and _is_preceded_by_cue(kind.cues)
        ),
        "context_against": _is_preceded_by_cue(IDENTIFIER_CUES),
    }
    return {
        name: F.when(condition, 1 if name.endswith("_for") else -1).otherwise(0)
        for name, condition in conditions.items()
    }


def build_feature_columns() -> dict[str, Column]:
    """Build the binary features that the classifier uses in addition to the votes."""
    value = F.col("value")
    features = {
        **{f"is_{kind.name}": F.col("kind") == kind.name for kind in PII_KINDS},
        "is_long": F.length(value) >= 12,
        "is_mixed": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        "is_assigned": F.col("before").rlike("[=:][ \"']*$"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    exprs = ((kind.name, build_expr(kind)) for kind in PII_KINDS)
    return F.coalesce(
        *(F.when(F.col("kind") == n, expr) for n, expr in exprs if expr is not None)
    )


def _is_preceded_by_cue(cues: str) -> Column:
    """Check whether a cue precedes the candidate, allowing up to two linking words in between."""
    links = "at|es|est|is|ist|me|no|number|on|to|us|was"
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})({cues})(\W{{1,3}}({links})){{0,2}}\W{{0,5}}$"
    )

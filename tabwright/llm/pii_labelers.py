"""PII type definitions: candidate patterns and the weak labelers that vote on their matches.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). Every type has a regex labeler, which validates a strict format or a
checksum, a gazetteer labeler, and a context labeler, which checks the words before the candidate.
All patterns run in linear time and constant stack space: quantifiers are possessive, and a run of characters is
matched only from its start.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

# Common given and family names in English, Spanish, French and German.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Peter Paul George Mary
    Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Alice Jane Laura José Juan Carlos
    Luis Miguel Antonio Javier María Maria Carmen Ana Lucía Sofía Isabel Jean Pierre Louis Jacques Nicolas Marie
    Camille Claire Sophie Hans Klaus Wolfgang Stefan Andreas Lukas Anna Ursula Petra Julia
""".split()
FAMILY_NAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Thompson Harris Clark Lee
    Doe García Garcia Rodríguez Martínez Hernández López González Pérez Sánchez Ramírez Torres Martin Bernard Dubois
    Durand Leroy Moreau Laurent Lefebvre Dupont Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Hoffmann
""".split()
# Capitalised words that precede a name, and words that mark a name as a place or an organisation.
NAME_OPENERS = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora Dear Hello Hi Contact Call Ask The".split()
NON_PII_WORDS = "University College Street Road Avenue Park Bank Company Inc Ltd Museum Airport Foundation".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Way Square".split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info de fr es uk us ca co".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "version|release|build|order|invoice|serial|isbn|tracking|commit|checksum|hash|sha1|sha256|md5|uuid"

LABELERS = ("regex", "gazetteer", "context")
Labeler = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. ``pattern`` finds candidates in texts matching ``trigger``, a cheap prefilter.

    ``cues`` matches context words for this type, and ``after_cue`` matches the text allowed between cue and candidate.
    For a ``base`` type, candidates accepted by the regex labeler are PII regardless of the other votes.
    """

    name: str
    trigger: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    cues: str
    after_cue: str = r"[^0-9\n]{0,16}"
    base: bool = False

    def votes(self, span: Column, left_context: Column) -> list[Column]:
        """Return the votes of the regex, gazetteer and context labelers."""

        def has_cue(cues: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<![\p{{L}}0-9])(?:{cues})(?![\p{{L}}0-9]){self.after_cue}\z"
            )

        context_vote = _vote(has_cue(self.cues), has_cue(NON_PII_CUES))
        return [self.regex(span), self.gazetteer(span), context_vote]


def _vote(is_pii: Column, is_non_pii: Column | bool = False) -> Column:
    return when(is_pii, 1).when(lit(is_non_pii), -1).otherwise(0)


def _predicate_labeler(predicate: Callable[[Column], Column]) -> Labeler:
    """Build a labeler that votes 1 if ``predicate`` holds and -1 otherwise. It never abstains."""
    return lambda span: _vote(predicate(span), True)


def _regex_labeler(pii_pattern: str, non_pii_pattern: str | None = None) -> Labeler:
    """Build a labeler that abstains if neither pattern matches. ``non_pii_pattern`` takes precedence if both match."""
    if non_pii_pattern is None:
        return lambda span: _vote(span.rlike(pii_pattern))
    return (
        lambda span: when(span.rlike(non_pii_pattern), -1)
        .when(span.rlike(pii_pattern), 1)
        .otherwise(0)
    )


def _any_of(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(span: Column) -> Column:
    return regexp_extract_all(span, lit("[0-9]"), 0)


def _is_ip(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(span: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(reverse(_extract_digits(span)), to_luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return size(_extract_digits(span)).between(16, 19) & (total % 10 == 0)


def _is_phone(span: Column) -> Column:
    return size(_extract_digits(span)).between(8, 15)


def _is_iban(span: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(span, "^(.{4})(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_mod97)
        == 1
    )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_DOMAIN_LABELER = _regex_labeler(
    rf"(?i)\W{_any_of(TOP_LEVEL_DOMAINS)}$", r"(?i)^no-?reply\b|\.(?:png|jpg|gif|svg)$"
)

# Spans are reported in this order.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_labeler("@"),
        _DOMAIN_LABELER,
        "e-?mail|mail|contact|write|correo|courriel",
        base=True,
    ),
    PiiType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _predicate_labeler(_is_ip),
        _regex_labeler(
            r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.", r"^(?:0|127|255)\."
        ),
        "ip|address|host|server|client|login",
        base=True,
    ),
    PiiType(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        _predicate_labeler(_is_card),
        _regex_labeler("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", "^.{0,12}$|^.{24}"),
        "card|visa|mastercard|amex|tarjeta|carte|karte|kreditkarte",
        base=True,
    ),
    PiiType(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _predicate_labeler(_is_phone),
        _regex_labeler(
            r"^\+(?:1|3[1-49]|4[1349]|5[2457]|61|8[16]|91)", "^.{0,7}$|^.{25}"
        ),
        "phone|tel|call|mobile|fax|teléfono|téléphone|telefon",
        base=True,
    ),
    PiiType(
        "spelled_email",
        r"[\[(]at[\])]",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        _regex_labeler(r"^[A-Za-z].*\W[A-Za-z]{2,6}$"),
        _DOMAIN_LABELER,
        "e-?mail|mail|contact|write|correo|courriel",
    ),
    PiiType(
        "local_phone",
        "[0-9]",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _predicate_labeler(lambda span: span.rlike(r"^\(?[2-9][0-9]{2}\W+[2-9]")),
        _regex_labeler(
            r"^\(?(?:202|206|212|213|305|312|404|415|416|512|617|702|713|718|917)",
            r"^\(?8(?:00|66|77|88)",
        ),
        "phone|tel|call|mobile|cell|fax",
    ),
    PiiType(
        "national_id",
        "[0-9]",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _predicate_labeler(lambda span: ~span.rlike("-00-|-0000")),
        _regex_labeler("^[0-8]", "^(?:000|666|9)"),
        "ssn|social security|tax id",
    ),
    PiiType(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _predicate_labeler(_is_iban),
        _regex_labeler(f"^{_any_of(IBAN_COUNTRIES)}"),
        "iban|account|cuenta|compte|konto",
    ),
    PiiType(
        "secret",
        "[0-9]",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        _regex_labeler(
            "[0-9][A-Za-z]++[0-9]++[A-Za-z]++[0-9]",
            "^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        ),
        _regex_labeler("^(?:AKIA|AIza|ghp_|gho_|glpat-|sk[-_]|xox[abp]-)"),
        "token|key|apikey|secret|password|passwd|bearer",
    ),
    PiiType(
        "address",
        "[0-9]",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_any_of(STREET_TYPES)}\b",
        _regex_labeler("^[1-9]", "^0"),
        _regex_labeler(" (?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane)$"),
        "lives?|living|address|resides?|ship|deliver",
    ),
    PiiType(
        "name",
        " ",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(NAME_OPENERS)} )"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}+",
        _regex_labeler(rf" \p{{Lu}}\. | {_any_of(FAMILY_NAMES)}$"),
        _regex_labeler(f"^{_any_of(GIVEN_NAMES)} ", rf"\b{_any_of(NON_PII_WORDS)}\b"),
        "mrs?|ms|dr|prof|herr|frau|madame|monsieur|señora?|dear|name is|name|signed|regards|contact",
        after_cue=r"[\s.,:]*",
    ),
)

"""Candidate PII spans and the labeling functions that vote on them: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.llm import gazetteers, spans

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class PiiKind:
    """The candidate pattern and labeler settings for one kind of PII.

    ``pattern`` runs only on texts that match the ``needs`` prefilter. If ``doubtful`` is set, matches that pass
    ``is_valid`` are always accepted, and those that fail use ``doubtful`` as their kind. ``layout`` matches the
    usual format of a value, ``listed`` matches gazetteer entries, and ``cues`` matches preceding context keywords.
    """

    name: str
    pattern: str
    cues: str
    needs: str | None = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    doubtful: str | None = None
    layout: str | None = None
    listed: str | None = None


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = F.aggregate(
        F.transform(F.reverse(_extract_digits(value)), luhn_term),
        F.lit(0),
        lambda acc, term: (acc + term) % 10,
    )
    return F.size(_extract_digits(value)).between(12, 19) & (checksum == 0)


def _is_iban(value: Column) -> Column:
    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(....)(.*)", "$2$1"), F.lit(r"\w"), 0
    )
    digits = F.array_join(
        F.transform(rotated, lambda character: F.conv(character, 36, 10)), ""
    )
    return (
        F.aggregate(
            _extract_digits(digits),
            F.lit(0),
            lambda remainder, digit: (10 * remainder + digit) % 97,
        )
        == 1
    )


_PHONE_CUES = "call|phone|tel|telephone|mobile|cell|fax|téléphone|telefon|teléfono"
_HONORIFIC = _regex_alternation(gazetteers.HONORIFICS)
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear on very long runs.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="e-?mail|contact|write|reach|courriel|correo",
        needs="@",
        is_valid=lambda value: F.lit(True),
        doubtful="mailbox",
        layout=r".*\.[A-Za-z]{2,}",
        listed=rf"@{_regex_alternation(gazetteers.MAIL_PROVIDERS)}\.",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip|address|host|client|login",
        is_valid=_is_ip_address,
        doubtful="host",
        layout=r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\b\.?){4}",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card|visa|mastercard|amex|account|carte|karte|konto|tarjeta|cuenta",
        is_valid=_is_card,
        doubtful="account",
        layout=r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
        listed=rf"^{_regex_alternation(gazetteers.CARD_PREFIXES)}.{{11}}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        is_valid=lambda value: F.size(_extract_digits(value)).between(9, 15),
        doubtful="telephone",
        layout=r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d){6}.*",
        listed=rf"^\+{_regex_alternation(gazetteers.DIALLING_CODES)}\b",
    ),
)

KINDS = (
    *BASE_KINDS,
    PiiKind(
        "telephone",
        r"(?<![\d+] ?)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        cues=_PHONE_CUES,
        layout=r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    ),
    PiiKind(
        "ssn",
        r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
        cues="ssn|social security",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        cues="iban|account|konto|compte|cuenta",
        is_valid=_is_iban,
    ),
    PiiKind(
        "street",
        rf"(?<!\w)\d{{1,5}}(?: {_CAPITALISED}){{1,3}} {_regex_alternation(gazetteers.STREET_TYPES)}\b",
        cues="lives?|address|resides?|home|ship to",
        listed=rf" {_regex_alternation(name for name in gazetteers.STREET_TYPES if len(name) > 2)}$",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_HONORIFIC}|dear) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        cues=rf"{_HONORIFIC}(?=\.? $)|name is|name(?=:)|dear|signed|regards|sincerely",
        needs=None,
        listed=rf"(?:^| ){_regex_alternation(gazetteers.GIVEN_NAMES)} | {_regex_alternation(gazetteers.SURNAMES)}$",
    ),
)

KIND_NAMES = list(
    dict.fromkeys(
        [*(kind.name for kind in KINDS), *(kind.doubtful for kind in BASE_KINDS)]
    )
)

_IMPERSONAL_CUES = "version|release|section|chapter|page|order|invoice|isbn|serial|tracking|total|copyright"


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    votes = [
        F.when(condition, vote)
        for condition, vote in ((against, -1), (in_favour, 1))
        if condition is not None
    ]
    return F.coalesce(*votes, F.lit(0))


def _binary_vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _has_word(text: Column, word_pattern: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{word_pattern})(?!\p{{L}})")


def _vote_on_validity(kind: PiiKind, match: Column) -> Column:
    return _binary_vote(match["is_valid"]) if kind.is_valid else _vote()


def _vote_on_layout(kind: PiiKind, match: Column) -> Column:
    return (
        _binary_vote(match["value"].rlike(f"^(?:{kind.layout})$"))
        if kind.layout
        else _vote()
    )


def _vote_on_placeholder(kind: PiiKind, match: Column) -> Column:
    """Vote against likely placeholders: short numbers, a single repeated digit, or an ascending digit sequence."""
    stripped = F.regexp_replace(match["value"], "[ ().+-]", "")
    return _vote(against=stripped.rlike(r"^(?:\d{0,6}$|(\d)\1*+$|0?123456789)"))


def _vote_on_known_value(kind: PiiKind, match: Column) -> Column:
    """Vote for gazetteer matches. Vote against unlisted names, since capitalisation alone is weak evidence."""
    if not kind.listed:
        return _vote()
    is_listed = match["value"].rlike(f"(?iu){kind.listed}")
    return (
        _binary_vote(is_listed) if kind.name == "name" else _vote(in_favour=is_listed)
    )


def _vote_on_impersonal_word(kind: PiiKind, match: Column) -> Column:
    return _vote(
        against=_has_word(
            match["value"], _regex_alternation(gazetteers.IMPERSONAL_WORDS)
        )
    )


def _vote_on_cue(kind: PiiKind, match: Column) -> Column:
    return _vote(in_favour=_has_word(match["before"], kind.cues))


def _vote_on_impersonal_cue(kind: PiiKind, match: Column) -> Column:
    return _vote(
        against=_has_word(
            match["before"], rf"(?:{_IMPERSONAL_CUES})(?=\W*(?:no|number|id)?\W*$)"
        )
    )


def _vote_on_embedded_match(kind: PiiKind, match: Column) -> Column:
    """Vote against matches embedded in a longer identifier."""
    return _vote(
        against=match["before"].rlike(r"[\p{L}\d_]\z")
        | match["after"].rlike(r"^[\p{L}\d_]")
    )


# Three labelers use regular expressions and check digits, two use gazetteers, and three use the surrounding context.
LABELERS = {
    "validity": _vote_on_validity,
    "layout": _vote_on_layout,
    "filler": _vote_on_placeholder,
    "known_value": _vote_on_known_value,
    "impersonal_word": _vote_on_impersonal_word,
    "cue": _vote_on_cue,
    "impersonal_cue": _vote_on_impersonal_cue,
    "glued": _vote_on_embedded_match,
}

# Span features the classifier uses in addition to the kind and the votes.
TRAITS = {
    "is_grouped": lambda match: match["value"].rlike(r"\d[ ().-]+\d"),
    "is_long": lambda match: F.length(match["value"]) > 11,
    "follows_label": lambda match: match["before"].rlike(r"[:=] *\z"),
    "opens_sentence": lambda match: match["before"].rlike(r"(?:^|[.!?\n]) *\z"),
}


def candidates(text: Column) -> Column:
    """Return all matches of every PII kind as an array of ``(start, end, kind, is_base, votes, traits)`` structs."""
    arrays_by_prefilter = {}
    for kind in KINDS:
        arrays_by_prefilter.setdefault(kind.needs, []).append(
            _find_candidates(kind, text)
        )
    matches_by_prefilter = {
        prefilter: F.concat(*arrays)
        for prefilter, arrays in arrays_by_prefilter.items()
    }
    return F.concat(
        *(
            (
                F.when(text.rlike(prefilter), matches).otherwise(F.array())
                if prefilter
                else matches
            )
            for prefilter, matches in matches_by_prefilter.items()
        )
    )


def _find_candidates(kind: PiiKind, text: Column) -> Column:
    def add_validity_flag(match: Column) -> Column:
        return match.withField(
            "is_valid", kind.is_valid(match["value"]) if kind.is_valid else F.lit(False)
        )

    def build_candidate(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.when(match["is_valid"], kind.name)
            .otherwise(kind.doubtful or kind.name)
            .alias("kind"),
            (match["is_valid"] & F.lit(kind.doubtful is not None)).alias("is_base"),
            F.array(*(labeler(kind, match) for labeler in LABELERS.values())).alias(
                "votes"
            ),
            F.array(*(trait(match).cast("int") for trait in TRAITS.values())).alias(
                "traits"
            ),
        )

    return F.transform(
        F.transform(
            spans.matches(text, kind.pattern, CONTEXT_CHARS), add_validity_flag
        ),
        build_candidate,
    )

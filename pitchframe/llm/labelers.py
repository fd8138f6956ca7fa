"""Weak supervision for PII: rules that propose candidate spans and labelers that vote on them.

Everything is built from Spark column expressions. A vote is 1 (PII), -1 (not PII) or 0 (abstain).

The patterns use possessive quantifiers and lookbehinds. They match the same text as their plain
forms, but run in linear time and without recursion on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    split,
    substr,
    transform,
    when,
)

LABELERS = ("shape", "checksum", "gazetteer", "context")
TRAITS = ("assigned", "glued", "long", "grouped")
CONTEXT_CHARS = 32


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: email TLDs, shared mailboxes, file extensions, public resolvers and unroutable IPs,
# card issuer prefixes, calling codes, IBAN countries, API key prefixes, given names, words in
# non-person names, street suffixes, titles, and context words that precede non-personal
# numbers.
_EMAIL_TLDS = _regex_alternation(
    "com org net edu gov io de fr es it uk nl ch ca au in jp br"
)
_SHARED_MAILBOXES = _regex_alternation("noreply no-reply postmaster webmaster git root")
_FILE_EXTENSIONS = _regex_alternation("png jpg jpeg gif svg js css")
_NON_PERSONAL_IPS = _regex_alternation(
    r"0\..* 127\..* 255\..* 1\.1\.1\.1 8\.8\.8\.8 8\.8\.4\.4 9\.9\.9\.9"
)
_CARD_ISSUER_PREFIXES = _regex_alternation("4 5[1-5] 2[2-7] 3[47] 35 6011 62 65")
_CALLING_CODES = _regex_alternation(
    "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]"
)
_TOLL_FREE_PREFIXES = _regex_alternation("800 833 844 855 866 877 888")
_IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
)
_API_KEY_PREFIXES = _regex_alternation(
    "AKIA ASIA AIza ghp_ gho_ glpat- hf_ sk- sk_live_ xox[abp]-"
)
_GIVEN_NAMES = _regex_alternation(
    "Ahmed Alice Anna Antonio Barbara Carlos Carmen Daniel David Elizabeth Emma Fatima Hans James"
    " Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Lucía Maria María Marie Mary"
    " Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan"
    " Susan Thomas Ursula William"
)
_NON_PERSON_WORDS = _regex_alternation(
    "Avenue Bank Church City College Commons Company Foundation Hospital Hotel Inc Institute"
    " License Ltd Park Public Road School Software Street University"
)
_STREET_SUFFIXES = _regex_alternation("Ave Avenue Blvd Boulevard Lane Rd Road Street")
_AMBIGUOUS_STREET_SUFFIXES = _regex_alternation(
    "Court Drive Place Square St Terrace Way"
)
_TITLES = "Attn Dear Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
_NON_PERSONAL_CUES = (
    "build checksum commit digest doi invoice isbn md5 order release section serial sha1 sha256 sku"
    " tracking version"
)


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _always_true(value: Column) -> Column:
    return lit(True)


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    total = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )
    return when(_digit_count(value).between(12, 19), total % 10 == 0).otherwise(False)


def _has_phone_length(value: Column) -> Column:
    return _digit_count(value).between(9, 15)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rearranged = concat(substr(value, lit(5)), left(value, lit(4)))
    characters = regexp_extract_all(rearranged, lit("[0-9A-Z]"), 0)
    return aggregate(characters, lit(0), update_remainder) == 1


@dataclass(frozen=True)
class Rule:
    """A pattern that proposes candidate spans of one `kind`, and the checks each labeler applies.

    `needs` is a prefilter: a text without it cannot match `pattern` and is skipped. A span that
    passes `base` is PII regardless of the votes. `prior` is the initial estimate of the fraction of
    candidates that are PII. Matching `shape` or `listed` gives a positive vote, and matching
    `misshapen` or `unlisted` a negative one. `cues` are context words that give a positive vote
    when they precede the value.
    """

    kind: str
    pattern: str
    needs: str
    prior: float
    cues: str
    base: Callable[[Column], Column] | None = None
    checksum: Callable[[Column], Column] | None = None
    shape: str | None = None
    misshapen: str | None = None
    listed: str | None = None
    unlisted: str | None = None

    def evidence(
        self, value: Column, left_context: Column, right_context: Column
    ) -> Column:
        """Return an array of the `LABELERS` votes on a span, followed by its `TRAITS` as 0 or 1."""
        checksum_vote = (
            self.checksum(value).cast("int") * 2 - 1 if self.checksum else lit(0)
        )
        traits = (
            left_context.rlike(r"""[:=]\s*+["']?$"""),
            left_context.rlike(r"[\p{L}\p{N}_/]\z")
            | right_context.rlike(r"^(?:[\p{L}\p{N}_/]|\.[0-9])"),
            length(value) > 24,
            value.rlike("[ ().-]"),
        )
        return array(
            _vote(value, self.shape, self.misshapen),
            checksum_vote,
            _vote(value, self.listed, self.unlisted),
            _vote(
                left_context,
                _preceding_cue_pattern(self.cues),
                _preceding_cue_pattern(_NON_PERSONAL_CUES),
            ),
            *(trait.cast("int") for trait in traits),
        )


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    vote = lit(0)
    for pattern, value in ((positive_pattern, 1), (negative_pattern, -1)):
        if pattern:
            vote = when(text.rlike(pattern), value).otherwise(vote)
    return vote


_DIGIT = "[0-9]"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_HOST_CUES = "address client host ip login server"
_EMAIL_CUES = "contact correo courriel e-?mail mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        prior=0.8,
        cues=_EMAIL_CUES,
        base=_always_true,
        shape=r"\.[A-Za-z]{2,24}$",
        misshapen=rf"\.(?:[0-9]++|{_FILE_EXTENSIONS})$",
        listed=rf"(?i)\.{_EMAIL_TLDS}$",
        unlisted=rf"(?i)^{_SHARED_MAILBOXES}@",
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGIT,
        prior=0.6,
        cues=_HOST_CUES,
        base=_has_valid_octets,
        checksum=_has_valid_octets,
        shape=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        misshapen=r"[0-9]{4}|\b(?:0[0-9]|[3-9][0-9]{2})",
        unlisted=f"^{_NON_PERSONAL_IPS}$",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        needs=_DIGIT,
        prior=0.3,
        cues="amex card carte credit karte mastercard tarjeta visa",
        base=_passes_luhn,
        checksum=_passes_luhn,
        shape=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        misshapen=r"^(?:[ -]?[0-9]){0,11}$|^.{38}",
        listed=f"^{_CARD_ISSUER_PREFIXES}.{{10}}",
        unlisted=f"^(?!{_CARD_ISSUER_PREFIXES}.{{10}})",
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGIT,
        prior=0.6,
        cues=_PHONE_CUES,
        base=_has_phone_length,
        checksum=_has_phone_length,
        shape=r"^\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?(?:[0-9][ .-]?){7,12}$",
        misshapen=r"^\+[0-9]++\.[0-9]++$",
        listed=rf"^\+{_CALLING_CODES}.{{7}}",
        unlisted=r"^\+0",
    ),
    Rule(
        "phone",
        r"(?=[(0-9])(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        needs=_DIGIT,
        prior=0.5,
        cues=_PHONE_CUES,
        shape=r"^\(?[2-9][0-9]{2}\D++[2-9]",
        misshapen=r"^\(?[01]",
        unlisted=rf"^\(?{_TOLL_FREE_PREFIXES}",
    ),
    Rule(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at",
        prior=0.6,
        cues=_EMAIL_CUES,
        shape=r"[\[(]dot[\])]",
        listed=rf"(?i)\W{_EMAIL_TLDS}$",
    ),
    Rule(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs=_DIGIT,
        prior=0.5,
        cues="insurance security ssn taxpayer tin",
        shape="^[0-8]",
        misshapen="^(?:000|666|9)|-00-|-0000$",
    ),
    Rule(
        "account",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        prior=0.4,
        cues="account compte cuenta iban konto transfer",
        checksum=_passes_mod_97,
        listed=f"^{_IBAN_COUNTRIES}",
        unlisted=f"^(?!{_IBAN_COUNTRIES})",
    ),
    Rule(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        needs=_DIGIT,
        prior=0.3,
        cues="api_?key auth bearer credential key passwd password secret token",
        shape=r"^(?:[0-9a-f]{32,64}$|(?=.*[a-z])(?=.*[A-Z])\w{24,}+$)",
        misshapen=r"(?:^|-)[a-z]{3,}+-[a-z]{3,}+-",
        listed=f"^{_API_KEY_PREFIXES}",
    ),
    Rule(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_regex_alternation(_TITLES)})"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        needs="",
        prior=0.2,
        cues=f"{_TITLES} name regards signed sincerely",
        misshapen=r"^(\S++) \1\b",
        listed=f"(?:^| ){_GIVEN_NAMES} ",
        unlisted=rf"\b{_NON_PERSON_WORDS}\b",
    ),
    Rule(
        "ip",
        rf"(?<![\w:]){_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
        r"(?!\w|:\w)",
        needs=":[0-9A-Fa-f]",
        prior=0.6,
        cues=_HOST_CUES,
        shape="^[23][0-9A-Fa-f]{3}:",
        misshapen=r"^\D++$|^(?:\w{1,2}:){7}",
        unlisted="(?i)^(?:fe80|ff0[0-9a-f]):",
    ),
    Rule(
        "address",
        r"[1-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){1,3}"
        rf" (?:{_STREET_SUFFIXES}|{_AMBIGUOUS_STREET_SUFFIXES})\b",
        needs=_DIGIT,
        prior=0.5,
        cues="address deliver home lives? living moved resides? ship",
        listed=f" {_STREET_SUFFIXES}$",
    ),
)

KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)

"""Candidate patterns and labeling rules for each kind of personal data.

A labeler is a boolean expression on the ``match`` column: true is a positive vote, false is a
negative vote, and null abstains. Repeated groups are possessive and matches begin only at the start
of a character run, so no input can cause quadratic backtracking or a stack overflow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# Gazetteers, as regex alternations: common top-level domains, card issuer prefixes, country
# calling codes, IBAN country codes, cloud and API key prefixes, given names, street suffixes.
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|ru|cn|jp|in|br|sa"
CARD_ISSUERS = "2[2-7]|3[4-7]|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|9[67][0-8]"
IBAN_COUNTRIES = "AE|AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SA|SE|TR"
API_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk_live_|sk-|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Ali|Alice|Ana|Anna|Antonio|Carlos|Carmen|Daniel|David|Elizabeth|Emma|Fatima|Hans|James|"
    "Jane|Jean|Jennifer|John|José|Juan|Julia|Laura|Linda|Maria|María|Marie|Mary|Michael|Mohammed|"
    "Omar|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William"
)
STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Square|Street"

# Context words indicating that the following number or code is a non-personal identifier.
NON_PERSONAL_CUES = (
    "build|checksum|commit|invoice|isbn|order|part|release|serial|sha\\d*|sku|version"
)
_EMAIL_CUES = "contact|correo|courriel|e-?mail|mail|write"
_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PersonalDataKind:
    """A kind of personal data, whose candidates are the leftmost matches of ``pattern``.

    ``needs`` is a cheap prefilter regex that any text with a candidate must match, and ``cues``
    are the context words that indicate this kind. ``proof`` is an optional deterministic rule that
    overrides the classifier; the votes on those candidates are still used to estimate labeler
    accuracy.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    regex: Column | None = None
    gazetteer: Column | None = None
    checksum: Column | None = None
    proof: Column | None = None


def standard_kinds() -> list[PersonalDataKind]:
    """Return the built-in kinds: four validated by rule and seven decided by the classifier."""
    match = col("match")
    digits = regexp_replace(match, "[^0-9]+", "")
    is_card = when(length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
        False
    )
    is_phone = length(digits).between(8, 15)
    is_ip = match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    first_word, last_word = (substring_index(match, " ", index) for index in (1, -1))
    return [
        PersonalDataKind(
            "email",
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            needs="@",
            cues=_EMAIL_CUES,
            regex=match.rlike(r"^[A-Za-z0-9][^@]{0,63}@.{1,253}\.[A-Za-z]{2,24}$"),
            gazetteer=_true_if_matches(rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$"),
            proof=lit(True),
        ),
        PersonalDataKind(
            "ip",
            r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
            needs="[0-9]",
            cues="address|client|host|ip|server",
            regex=is_ip,
            proof=is_ip,
        ),
        PersonalDataKind(
            "card",
            r"[0-9](?:[\x20-]?[0-9]){12,}+",
            needs="[0-9]",
            cues="amex|card|carte|karte|mastercard|tarjeta|visa",
            regex=match.rlike(
                r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?$"
            ),
            gazetteer=match.rlike(f"^(?:{CARD_ISSUERS})"),
            checksum=is_card,
            proof=is_card,
        ),
        PersonalDataKind(
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            needs="[0-9]",
            cues=_PHONE_CUES,
            regex=is_phone,
            gazetteer=_true_if_matches(rf"^\+(?:{CALLING_CODES})"),
            proof=is_phone,
        ),
        PersonalDataKind(
            "spelled_email",
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
            needs=r"[\[(]at[\])]",
            cues=_EMAIL_CUES,
            regex=_true_if_matches(_DOT),
            gazetteer=match.rlike(rf"(?i)\b(?:{TOP_LEVEL_DOMAINS})$"),
        ),
        PersonalDataKind(
            "local_phone",
            r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]){6,9}+(?![ .-]?[0-9]|\w)",
            needs="[0-9]",
            cues=_PHONE_CUES,
            regex=_true_if_matches(r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"),
        ),
        PersonalDataKind(
            "national_id",
            r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
            needs="[0-9]",
            cues="id|social security|ssn|taxpayer",
            regex=match.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        ),
        PersonalDataKind(
            "iban",
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
            needs="[0-9]",
            cues="account|compte|cuenta|iban|konto",
            gazetteer=match.rlike(f"^(?:{IBAN_COUNTRIES})"),
            checksum=_passes_mod_97(replace(match, lit(" "))),
        ),
        PersonalDataKind(
            "secret",
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA)(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+",
            needs="[0-9]|A[KS]IA",
            cues="api.?key|bearer|key|passwd|password|pwd|secret|token",
            regex=_true_if_matches("^A[KS]IA[A-Z0-9]{16}$"),
            gazetteer=_true_if_matches(f"^(?:{API_KEY_PREFIXES})"),
        ),
        PersonalDataKind(
            "name",
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms) ){_CAPITALISED_WORD} "
            rf"(?!(?:{GIVEN_NAMES}) \p{{Lu}}){_CAPITALISED_WORD}",
            needs="",
            cues=r"dear|dr|frau|herr|mme|mr|mrs|ms|name is|name|señor|señora|signed",
            regex=when(first_word == last_word, False),
            gazetteer=_true_if_matches(f"^(?:{GIVEN_NAMES}) "),
        ),
        PersonalDataKind(
            "address",
            rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{2,4}}+",
            needs="[0-9]",
            cues="address|deliver to|lives? at|ship to",
            gazetteer=_true_if_matches(rf" (?:{STREET_SUFFIXES})\b"),
        ),
    ]


def _true_if_matches(pattern: str) -> Column:
    return when(col("match").rlike(pattern), True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1

"""High-recall generation of candidate PII spans, and feature extraction for those spans."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    conv,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sign,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import bind, prefix_scan

# Keywords that typically precede each kind of PII. Kinds are listed in reporting order.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|send",
    "ip": "ip|ipv6|address|host|client|from|login|connect",
    "card": "card|visa|mastercard|amex|credit|debit|payment|paid|karte|carte|tarjeta",
    "phone": "phone|tel|t.l.f?|call|mobile|cell|fax|text|ring|dial|reach|whatsapp",
    "ssn": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "birthdate": "born|birth|dob|geboren|naissance|nacimiento",
    "address": "address|live|resid|home|ship|deliver|moved",
    "name": r"mr\b|mrs\b|ms\b|dr\b|prof\b|dear\b|name\b|signed\b|regards|sincerely|patient\b",
}
KINDS = tuple(CONTEXT_KEYWORDS)

# Preceding keywords and trailing units that suggest a number is not PII.
NON_PII_KEYWORDS = (
    "order|invoice|version|release|build|isbn|sku|serial|tracking|ticket|ref|part|model|total"
    "|price|timestamp|published|updated|due|error|batch|item|case"
)
UNIT_PATTERN = r"^ ?(%|(usd|eur|units|bytes|ms|km|kg|points|views)\b)"

CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """A regex rule whose candidates are the leftmost non-overlapping matches of `pattern`.

    It only runs on texts that match the prefilter regex `needs`. Well-formed matches of a `base`
    generator are always treated as PII.
    """

    kind: str
    needs: str
    pattern: str
    least_length: int = 0
    base: bool = False


_DIGIT = "[0-9]"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
_PROPER_NOUN = r"\p{Lu}\p{Ll}{1,24}+"
_STREET_SUFFIX = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way|Place"
)

# The lookbehinds and possessive quantifiers do not change the matches. They prevent long runs of
# letters or digits from being retried at every position or causing a stack overflow.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    CandidateGenerator("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", 13, base=True),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", 8, base=True),
    CandidateGenerator(
        "email",
        r"(?:dot|DOT)[\]) ]",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[A-Za-z]{{2,63}}+){{1,3}}",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])", 7
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?:\+[0-9]{1,3} ?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)"
        r"[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![0-9])0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])", 10
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        15,
    ),
    CandidateGenerator(
        "birthdate",
        _DIGIT,
        r"(?<![0-9])(?:[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},?) [0-9]{{4}})(?![0-9])",
    ),
    CandidateGenerator(
        "address",
        _DIGIT,
        rf"(?<![0-9])[0-9]{{1,5}} (?:{_PROPER_NOUN} ){{1,3}}(?:{_STREET_SUFFIX})\b",
    ),
    CandidateGenerator(
        "name",
        "",
        rf"(?=\p{{Lu}})(?!(?:Mr|Mrs|Ms|Dr|Prof|Dear|Patient) ){_PROPER_NOUN}(?: {_PROPER_NOUN}){{1,2}}",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text as `(kind, start, end, base, features)`.

    Offsets are in code points and `end` is exclusive. Spans from different generators may overlap.
    """

    def split_on_pattern(generator: CandidateGenerator, text: Column) -> Column:
        split = struct(
            lit(generator.kind).alias("kind"),
            lit(generator.base).alias("base"),
            lit(generator.least_length).alias("least_length"),
            regexp_extract_all(text, lit(generator.pattern), 0).alias("values"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return when(text.rlike(generator.pattern), split)

    def apply_generators(text: Column) -> Column:
        splits_by_prefilter = [
            when(
                text.rlike(prefilter),
                array(
                    *(
                        split_on_pattern(gen, text)
                        for gen in GENERATORS
                        if gen.needs == prefilter
                    )
                ),
            ).otherwise(array())
            for prefilter in dict.fromkeys(gen.needs for gen in GENERATORS)
        ]
        return array_compact(concat(*splits_by_prefilter))

    return transform(
        flatten(transform(bind(text, apply_generators), _locate_matches)),
        _featurize_match,
    )


def _locate_matches(split: Column) -> Column:
    """Compute match offsets as a prefix sum of lengths, and extract context from adjacent gaps.

    Indexing into the text instead would rescan it from the start for every match.
    """
    values, gaps = split["values"], split["gaps"]
    offset_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
    matches = transform(
        prefix_scan(offset_deltas, lambda left, right: left + right),
        lambda end, i: struct(
            split["kind"].alias("kind"),
            split["base"].alias("base"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            regexp_replace(values[i], "[^0-9]+", "").alias("digits"),
            lower(F.right(gaps[i], lit(CONTEXT_CHARS))).alias("before"),
            lower(F.left(gaps[i + 1], lit(CONTEXT_CHARS))).alias("after"),
        ),
    )
    return F.filter(
        matches, lambda match: length(match["value"]) >= split["least_length"]
    )


def _featurize_match(match: Column) -> Column:
    def build_candidate(is_well_formed: Column) -> Column:
        meets_min_length = (match["kind"] != "card") | (length(match["digits"]) >= 16)
        features = [is_well_formed, *_format_features(match), *_context_features(match)]
        return struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            (match["base"] & is_well_formed & meets_min_length).alias("base"),
            array(*(feature.cast("int") for feature in features)).alias("features"),
        )

    return bind(_is_well_formed(match), build_candidate)


def _format_features(match: Column) -> list[Column]:
    value, digits = match["value"], match["digits"]
    return [
        *(match["kind"] == kind for kind in KINDS),
        length(value),
        length(digits),
        F.ascii(digits),
        size(array_distinct(F.split(digits, ""))),
        regexp_count(value, lit(r"\w+")),
        *(
            value.rlike(pattern)
            for pattern in (" ", "-", r"\.", "/", ":", r"[(\[]", r"^\+")
        ),
    ]


def _context_features(match: Column) -> list[Column]:
    before, after = match["before"], match["after"]

    def score_proximity(keywords: str) -> Column:
        """Score the nearest preceding keyword: higher when closer, or 0 if there is none."""
        keyword_end = length(regexp_extract(before, rf"(?s)^.*\b(?:{keywords})", 0))
        return sign(keyword_end) * (CONTEXT_CHARS + keyword_end - length(before))

    return [
        coalesce(
            *(
                when(match["kind"] == kind, score_proximity(CONTEXT_KEYWORDS[kind]))
                for kind in KINDS
            )
        ),
        score_proximity(NON_PII_KEYWORDS),
        before.rlike(r"(\w|\w[./-]|[#$€£])\z"),
        before.rlike(r"[0-9] \z"),
        after.rlike(r"^(\w|[./-]\w)"),
        after.rlike("^ [0-9]"),
        after.rlike(UNIT_PATTERN),
    ]


def _is_well_formed(match: Column) -> Column:
    """Return whether the value passes the range checks or checksum for its kind, if any."""
    kind = match["kind"]
    value = match["value"]
    digits = match["digits"]
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    ip_pattern = rf"^(?:{octet}(?:\.{octet}){{3}}|\w+(?::\w+){{7}}|(?:\w+:)+(?::\w+)+)$"
    return (
        when(kind == "ip", value.rlike(ip_pattern))
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .when(kind == "ssn", digits.rlike("^(?!000|666|9)...(?!00)..(?!0000)"))
        .when(kind == "iban", _passes_mod_97(replace(value, lit(" "))))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = transform(
        F.split(reverse(digits), ""),
        lambda digit, i: digit.try_cast("int") * (1 + i % 2),
    )
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return checksum % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    The country code and check digits are moved to the end, and letters are mapped to 10-35.
    """
    chars = F.split(regexp_replace(iban, "^(....)(.*)", "$2$1"), "")
    remainder = aggregate(
        chars,
        lit(0),
        lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
        % 97,
    )
    return remainder == 1

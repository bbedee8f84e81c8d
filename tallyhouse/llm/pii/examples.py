"""Synthetic annotated sentences for training a detector when no labeled documents are available.

All values are generated from random characters. Each kind of PII appears after its context
keywords, while hard negatives appear after other words or with an invalid checksum, so the model
has to use both format and context features.
"""

import string
from collections.abc import Callable
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.expressions import literal_dataframe


class _KindTemplate(NamedTuple):
    """Context prefixes and value templates for one kind of PII.

    In a template, # is a digit, % a digit from 1 to 8, ? a hex digit, ~ a word and ^ a proper noun.
    """

    leads: str  # Pipe-delimited context prefixes that indicate this kind.
    distinctive: tuple[
        str, ...
    ]  # Templates that are PII even without a context prefix.
    ambiguous: tuple[
        str, ...
    ] = ()  # Templates that are PII only after a context prefix.
    look_alikes: tuple[str, ...] = ()  # Templates that are never PII (hard negatives).


_KIND_TEMPLATES = {
    "email": _KindTemplate(
        "email: |write to |contact |mail me at |send it to ",
        ("~.~@~.~", "~##@~.~.~", "~ [at] ~ [dot] ~", "~.~(at)~(dot)~", "~ at ~ dot ~"),
    ),
    "ip": _KindTemplate(
        "IP |client address |login from |host: |connected to ",
        (
            "1##.##.#.1##",
            "##.1##.##.##",
            "2???:???:????:??:????:????:???:????",
            "2???:???::????:?",
        ),
        look_alikes=("#.##.%###.##", "3##.#.##.9##", "1#:3#:4#", "??:??:??:??:??:??"),
    ),
    "card": _KindTemplate(
        "card number |Visa |paid with |credit card: |Amex |debit card no. |Karte |carte ",
        ("#### #### #### ####", "####-####-####-####", "#" * 16, "37## ###### #####"),
        ("34" + "#" * 13, "4" + "#" * 12, "36" + "#" * 12),
        ("#" * 22, "## ## ### #### ## #### ### ##", "20## 20## 20## 20## 20##"),
    ),
    "phone": _KindTemplate(
        "phone: |call me on |Tel. |mobile |fax |my phone number is |call |text me at |Telefon ",
        (
            "+1 (###) ###-####",
            "+%# ## #### ####",
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
        ),
        (
            "%#########",
            "%## ### ####",
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%##/#######",
        ),
        ("+%.######", "0%/1#/20##", "0%.1#.20##"),
    ),
    "ssn": _KindTemplate(
        "SSN |SSN: |social security number |taxpayer number is |tax id ",
        ("%##-%#-%###",),
        ("%##%#%###", "%## %# %###"),
        ("9##-##-####", "000-##-####"),
    ),
    "iban": _KindTemplate(
        "IBAN |IBAN: |bank account |transfer to |wire it to |Konto ",
        (
            "DE00" + " ####" * 4 + " ##",
            "GB00ABCD" + "#" * 14,
            "FR00" + "#" * 23,
            "BE00" + "#" * 12,
        ),
    ),
    "birthdate": _KindTemplate(
        "born |born on |date of birth: |DOB |birthday is |geboren am |date de naissance : ",
        (),
        (
            "19##-0%-1#",
            "1#/0%/19##",
            "%.%.19##",
            "March %, 19##",
            "2# Oct 19##",
            "0%/2#/##",
        ),
    ),
    "address": _KindTemplate(
        "address: |lives at |ship to |moved to |resides at ",
        ("%# ^ Street", "%### ^ ^ Avenue", "% ^ Road", "%## ^ Blvd", "%## ^ Lane"),
    ),
    "name": _KindTemplate(
        "Mr. |Mrs |Ms. |Dr. |Dear |my name is |Name: |signed by |Regards,\n|patient ",
        (),
        ("^ ^", "^ ^", "^ ^ ^"),
    ),
}

# Context prefixes for numbers, dates and names that are not PII.
_NON_PII_PREFIXES = (
    "order |order #|invoice no. |version |build |ISBN |SKU-|serial number |tracking code |ticket "
    "|ref: |part |total $|timestamp |published |updated on |due |error |batch |item/"
).split("|")


def generate_annotated_sentences(
    spark: SparkSession, num_sentences: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `(text, spans)` rows in the schema that `detection.train` expects."""
    rng = Random(seed)
    return literal_dataframe(
        spark,
        [_generate_sentence(rng) for _ in range(num_sentences)],
        "text string, spans array<struct<kind string, start int, end int>>",
    )


def _generate_sentence(rng: Random) -> dict:
    kind, templates = rng.choice(list(_KIND_TEMPLATES.items()))
    template = rng.choice(
        templates.distinctive + templates.ambiguous + templates.look_alikes
    )
    value = _fill_template(template, rng)
    is_distinctive = template in templates.distinctive
    if kind in _CHECKSUMS:
        is_valid = rng.random() < 0.6
        value = _CHECKSUMS[kind](value, 0 if is_valid else 1)
        is_distinctive = is_distinctive and is_valid
    prefix, is_pii = rng.choice(
        [
            (
                rng.choice(templates.leads.split("|")),
                template not in templates.look_alikes,
            ),
            (
                rng.choice(_NON_PII_PREFIXES),
                is_distinctive and kind not in ("phone", "ssn"),
            ),
            (
                _fill_template(rng.choice(["", "", "~. ", "~, ", "(", "~ 1## "]), rng),
                is_distinctive,
            ),
        ]
    )
    before = _fill_template("~ " * rng.randrange(7), rng) + prefix
    after = _fill_template(
        rng.choice(["", ".", ", ~ ~", " ~ ~ ~.", ")", "\n~", " ## ~"]), rng
    )
    span = {"kind": kind, "start": len(before), "end": len(before + value)}
    return {"text": before + value + after, "spans": [span] * is_pii}


def _fill_template(template: str, rng: Random) -> str:
    alphabets = {"#": string.digits, "%": "12345678", "?": "0123456789abcdef"}

    def expand_symbol(symbol: str) -> str:
        if symbol not in "~^":
            return rng.choice(alphabets.get(symbol, symbol))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word.title() if symbol == "^" else word

    return "".join(map(expand_symbol, template))


def _with_luhn_digit(number: str, error: int) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    checksum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return f"{number[:-1]}{(error - checksum) % 10}"


def _with_iban_digits(iban: str, error: int) -> str:
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
    return f"{iban[:2]}{98 - remainder + error:02}{iban[4:]}"


_CHECKSUMS: dict[str, Callable[[str, int], str]] = {
    "card": _with_luhn_digit,
    "iban": _with_iban_digits,
}

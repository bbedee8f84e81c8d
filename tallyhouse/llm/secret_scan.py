"""Detect credentials using a compression-based novelty score.

A string in a sensitive context, such as the value of a variable named like a key, is either a
secret or a harmless name, path or placeholder. Harmless strings consist of words that already occur
in the surrounding code or the corpus's identifiers. Each candidate is therefore appended to its
context and compressed with Zstandard, using a dictionary of identifiers. It is reported as novel if
the increase in compressed size is close to its own length.

Matches of the three base patterns are reported regardless of novelty. The scan is a single pass
with no shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    concat,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.workers import ship_library


class SecretPattern(NamedTuple):
    """A rule for finding candidate secrets. The last group of `regex` captures the candidate.

    The regex must be compatible with Python, Java and RE2. A base pattern's span is the full match.
    """

    kind: str
    regex: str
    least_length: int
    base: bool = False


_VALUE = r"[A-Za-z0-9+/_=~!@#$%^&*.-]*[A-Za-z0-9+/_=~!@#$%^&*-]"

PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        base=True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16, base=True),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32, base=True),
    # A value following a sensitive name in an assignment, header, flag, call, tag or sentence.
    SecretPattern(
        "named",
        r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth(?:orization)?|bearer"
        r"|signature|cookie)s?(?:[_.-][a-z0-9]{1,12}){0,3}(?: is)?[ \t\"'\]]{0,8}"
        rf"[:=,(> ][=>]?[ \t\"'`]{{0,8}}(?:(?:bearer|basic|token) )?({_VALUE})",
        12,
    ),
    SecretPattern("url", r"://[^\s:/@]{1,64}:([!#-&(-.0-?A-~]{1,256})@", 10),
    # Prefixes that providers add to their tokens so that scanners can detect them.
    SecretPattern(
        "issued",
        r"\b((?:gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-|AIza|ASIA|eyJ)[\w.-]*\w)",
        20,
    ),
    SecretPattern(
        "pem", r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])", 32
    ),
)

# Common words in code identifiers and placeholders.
CODE_WORDS = """
access account admin application argument array authentication authorization backend base buffer
build cache callback certificate change channel class client cloud column command config
configuration connection constant content context controller create credentials current data
database default delete demo deploy development directory document dummy element enabled encoded
encryption endpoint enter environ environment error event example factory field file filter format
from function generate generator get global goes handler hash header here host identifier index
input insert instance interface internal item json key label length list load local login manager
message method model module name namespace none null number object option output parameter parse
password path payload placeholder primary private process production project property provider
public query random read redacted refresh register replace request required resource response result
return sample schema secret secure server service session settings signing source staging standard
state storage store string system table target template test this token type undefined unknown
update user username valid value variable version with your
""".split()

# Number of context characters on each side of a candidate to compare it with.
CONTEXT_CHARS = 512

_WORD_BREAK = re.compile(r"[\s_./-]+|(?<=[a-z])(?=[A-Z])")

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "novelty": pa.float64(),
    }
)


def find_common_identifiers(documents: DataFrame, vocab_size: int = 4096) -> list[str]:
    """Return the top `vocab_size` words and identifier parts by descending document frequency.

    Tokens are runs of 4 to 24 letters. A token is not counted in documents where it is itself a
    candidate secret, so a widely copied key or password does not enter the vocabulary.
    """

    def extract_candidates(pattern: SecretPattern) -> Column:
        last_group = re.compile(pattern.regex).groups
        values = regexp_extract_all(text_or_empty(), lit(pattern.regex), last_group)
        return F.filter(values, lambda value: length(value) >= pattern.least_length)

    tokens = regexp_extract_all(text_or_empty(), lit("[A-Za-z][a-z]{3,23}"), 0)
    candidates = concat(
        *(extract_candidates(pattern) for pattern in PATTERNS if not pattern.base)
    )
    document_tokens = documents.select(
        explode(array_except(tokens, candidates)).alias("part")
    )
    counts = document_tokens.groupBy("part").count()
    # Unlike `collect`, `toArrow` merges each partition's top rows in a task and returns only the
    # final result to the driver.
    return (
        counts.orderBy(desc("count"), "part")
        .limit(vocab_size)
        .toArrow()["part"]
        .to_pylist()
    )


def scan_secrets(
    documents: DataFrame, identifiers: Sequence[str], min_novelty: float = 0.65
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end, base, novelty)`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `PATTERNS`
    order. Base spans are always included and have null novelty. For other spans, novelty is
    compressed bytes per character; they must meet `min_novelty` and not be contained in an earlier
    non-base span. Null or empty text has no secrets. Only the text is used, so null ids and
    duplicate rows get no special handling.
    """
    ship_library(documents.sparkSession)

    @arrow_udf(from_arrow_type(pa.list_(_SPAN)))
    def detect_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(identifiers)
        for texts in batches:
            spans_by_row = [[] for _ in range(len(texts))]
            for pattern in PATTERNS:
                # Prefilter with RE2, which rules out most texts much faster than Python's `re`.
                has_match = pc.match_substring_regex(texts, pattern.regex)
                for i in pc.indices_nonzero(has_match).to_pylist():
                    spans_by_row[i] += _find_spans(texts[i].as_py(), pattern, scorer)
            yield pa.array(
                [
                    _select_reportable_spans(spans, min_novelty)
                    for spans in spans_by_row
                ],
                pa.list_(_SPAN),
            )

    return documents.withColumn("secrets", detect_secrets(text_or_empty()))


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, identifiers: Sequence[str]):
        # References to the end of a dictionary are cheapest, so put the most common words last.
        content = _normalize_identifiers(
            " ".join([string.digits, *reversed(identifiers)])
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary)
        # The dictionary only supplies matches. A prefix of common words also gives the entropy
        # coder typical letter frequencies; without it, every unmatched letter in a short text would
        # cost a full byte.
        self._lead = _normalize_identifiers(
            " ".join([*CODE_WORDS, string.digits * 2, string.ascii_lowercase])
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes added per character of `text[start:end]`.

        Other occurrences of the value are removed from the context so they do not lower its score.
        """
        value = text[start:end]
        after = text[end : end + CONTEXT_CHARS]
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        context = self._lead + _normalize_identifiers(
            f" {after} {before}".replace(value, "")
        )
        return max(
            self._size(context + _normalize_identifiers(value)) - self._size(context), 0
        ) / len(value)

    def _size(self, content: bytes) -> int:
        return len(self._compressor.compress(content))


def _normalize_identifiers(code: str) -> bytes:
    """Map `apiKey`, `API_KEY` and `api-key` to one form so naming style does not affect novelty."""
    return _WORD_BREAK.sub(" ", code).lower().encode()


def _find_spans(
    text: str, pattern: SecretPattern, scorer: NoveltyScorer
) -> Iterator[tuple]:
    for match in re.finditer(pattern.regex, text, re.ASCII):
        start, end = match.span(match.re.groups)
        value = text[start:end]
        if len(value) < pattern.least_length:
            continue
        if pattern.base:
            yield pattern.kind, *match.span(), True, None
        else:
            yield pattern.kind, start, end, False, scorer.novelty(text, start, end)


def _select_reportable_spans(spans: list[tuple], min_novelty: float) -> list[tuple]:
    reportable_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        _, _, end, is_base, novelty = span
        if is_base:
            reportable_spans.append(span)
        elif novelty >= min_novelty and end > max_end:
            reportable_spans.append(span)
            max_end = end
    return reportable_spans

"""Strict parsing of incoming CSV lines against a feed's declared schema.

Spark's CSV reader is permissive: it repairs stray quotes, pads short records and parses `+1` as a
number. This parser rejects such lines so that they are quarantined rather than silently coerced.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    isnull,
    left,
    length,
    when,
)

from tallyhouse.sources.feeds import EVENTS, FIRMS, USERS, Feed

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Quotes are escaped only by doubling. If unset, `charToEscapeQuoteEscaping` would make NUL a
# special character, so it is set to a line feed, which never occurs within a line.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}

# Required format for each data type. Range validation is left to the cast.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format for the feed `name`: a header row, then records in the column order of `feed`."""

    name: str
    feed: Feed

    @property
    def columns(self) -> dict[str, str]:
        """Return the CSV column names and types, which exclude `received_at`."""
        return {
            name: dtype
            for name, dtype in self.feed.columns.items()
            if name != "received_at"
        }

    @property
    def header(self) -> str:
        return ",".join(self.columns).upper()

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Validate and parse this feed's lines into typed columns, skipping headers and blanks.

        `lines_df` requires `feed`, `line_no` and `line_text`. When `accepted` is false, all typed
        columns are null and `problem` is `quoting`, `field_count` or the first invalid column.
        """
        text = col("line_text")
        trimmed_text = left(text, length(text) - 1)
        records_df = (
            lines_df.filter((col("feed") == self.name) & (col("line_no") != 1))
            .filter(~text.isin("", "\r"))
            .withColumn(
                "line_text", when(text.endswith("\r"), trimmed_text).otherwise(text)
            )
            # Wrap in explode so that Spark does not re-parse the fields for every filter on them.
            .withColumn("_fields", explode(array(self._split(text))))
        )
        fields = col("_fields")
        typed_df = records_df.withColumns(
            {
                name: _cast_field(fields[name], dtype)
                for name, dtype in self.columns.items()
            }
        )
        valid_quoting = text.rlike(
            _anchor_pattern(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
        )
        rejection_reason = coalesce(
            when(
                fields.isNull(), when(valid_quoting, "field_count").otherwise("quoting")
            ),
            *(
                when(fields[name].isNotNull() & isnull(name), name)
                for name in self.columns
            ),
        )
        is_accepted = isnull("problem")
        return typed_df.withColumn("problem", rejection_reason).select(
            *lines_df.columns,
            is_accepted.alias("accepted"),
            "problem",
            *(when(is_accepted, col(name)).alias(name) for name in self.columns),
        )

    def _split(self, text: Column) -> Column:
        """Parse a line into a struct of unquoted strings, or null if the line is malformed."""
        is_well_formed = text.rlike(
            _anchor_pattern(",".join([FIELD_PATTERN] * len(self.columns)))
        )
        string_schema = ", ".join(f"{name} string" for name in self.columns)
        return when(is_well_formed, from_csv(text, string_schema, CSV_OPTIONS))


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return accepted lines as typed rows with their source file and line metadata."""
    return parsed_df.filter("accepted").drop("feed", "accepted", "problem", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter(~col("accepted"))
    return rejected_df.select(
        "line_id", "file_name", "file_date", "line_no", "line_text", "problem"
    )


def _cast_field(field: Column, dtype: str) -> Column:
    if dtype == "string":
        return field
    return when(
        field.rlike(_anchor_pattern(TYPE_PATTERNS[dtype])), field.try_cast(dtype)
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


EVENT_FILES = CsvFormat("events", EVENTS)
USER_FILES = CsvFormat("users", USERS)
FIRM_FILES = CsvFormat("firms", FIRMS)
FORMATS = (EVENT_FILES, USER_FILES, FIRM_FILES)

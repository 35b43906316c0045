"""Parse dump lines with fixed schemas, validate them, and clean the accepted records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from forumlake.functions.cleaning import coerce_epoch, strip_nul, strip_type_prefix
from forumlake.sources.dumps import (
    COMMENT_PREFIX,
    DUMP_ORDER,
    SUBMISSION_PREFIX,
    Dumps,
    has_prefix,
)
from forumlake.sources.json_lines import extract_raw_values, with_parsed_json
from forumlake.tables import (
    BOOLEAN,
    COMMENT,
    DOUBLE,
    LONG,
    STRING,
    SUBMISSION,
    Table,
    struct_of,
)

# Validation outcomes. The last three are rejection reasons; the first that applies is reported.
ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
EMPTY_ID = "empty_id"
BAD_EPOCH = "bad_epoch"


@dataclass(frozen=True)
class FieldType:
    """The Spark type, default value and cleaning function of a JSON field."""

    json_type: DataType
    default: str | int | float | bool
    clean: Callable[[Column], Column] = lambda value: value


TEXT = FieldType(STRING, "", strip_nul)
TYPED_ID = FieldType(STRING, "", lambda value: strip_type_prefix(strip_nul(value)))
INTEGER = FieldType(LONG, 0)
NUMBER = FieldType(DOUBLE, 0.0)
FLAG = FieldType(BOOLEAN, False)
# Timestamps may arrive as integers, decimals or strings.
TIME = FieldType(STRING, "0", coerce_epoch)

# Matches values that Spark's parser may have reformatted: doubles, -0, arrays and objects.
_REFORMATTED_PATTERN = (
    r'\A(?:-?\d++\.\d++(?:E-?\d++)?|0|"?-?Infinity"?|[\[{]\D*+\d(?s:.*)[]}])\z'
)


@dataclass(frozen=True, eq=False)
class RecordKind:
    """The schema and cleaning rules for one kind of dump file.

    Attributes:
        fields: The top-level JSON keys to read (case-sensitive). All others are ignored.
        renamed: Maps JSON keys to column names, where they differ.
    """

    prefix: str
    table: Table
    fields: dict[str, FieldType] = field(repr=False)
    renamed: dict[str, str] = field(repr=False)

    @property
    def json_schema(self) -> StructType:
        return struct_of(
            {key: field_type.json_type for key, field_type in self.fields.items()}
        )

    @property
    def string_keys(self) -> list[str]:
        return [
            key
            for key, field_type in self.fields.items()
            if field_type.json_type == STRING
        ]

    @property
    def time_keys(self) -> list[str]:
        return [key for key, field_type in self.fields.items() if field_type is TIME]

    @property
    def columns(self) -> list[str]:
        return [self.renamed.get(key, key) for key in self.fields]

    # Cached because they take thousands of JVM calls to build and every micro-batch needs them.

    @cached_property
    def raw_columns(self) -> list[Column]:
        """One column per key: the original text in `spelled` if present, else the `record` value."""
        return [
            (
                F.coalesce(f"spelled.{key}", f"record.{key}").alias(key)
                if key in self.string_keys
                else F.col(f"record.{key}")
            )
            for key in self.fields
        ]

    @cached_property
    def may_be_respelled(self) -> Column:
        """Whether the parser may have reformatted a string or timestamp field of `record`."""
        return reduce(
            or_,
            (_may_be_reformatted(F.col(f"record.{key}")) for key in self.string_keys),
        )

    @cached_property
    def may_clean_wrongly(self) -> Column:
        """Whether reformatting by the parser could change a cleaned value."""
        checks = {key: _may_be_reformatted for key in self.string_keys}
        checks |= dict.fromkeys(self.time_keys, _may_lose_epoch_precision)
        return reduce(
            or_, (check(F.col(f"record.{key}")) for key, check in checks.items())
        )

    @cached_property
    def cleaned_columns(self) -> list[Column]:
        """The cleaned table columns, computed from raw columns with defaults already filled in."""
        return [
            field_type.clean(F.col(key)).alias(column)
            for (key, field_type), column in zip(
                self.fields.items(), self.columns, strict=True
            )
        ]

    @cached_property
    def outcome(self) -> Column:
        """The validation outcome of a line, based on its cleaned values."""
        unparsed_outcome = F.when(
            F.col("line").rlike(r"[^ \t\r\n]"), MALFORMED
        ).otherwise(BLANK)
        return (
            F.when(~F.col("is_decoded"), unparsed_outcome)
            .when(F.col("id") == "", EMPTY_ID)
            .when(reduce(or_, map(F.isnull, self.time_keys)), BAD_EPOCH)
            .otherwise(ACCEPTED)
        )


COMMENTS = RecordKind(
    COMMENT_PREFIX,
    COMMENT,
    fields={
        "id": TEXT,
        "body": TEXT,
        "link_id": TYPED_ID,
        "parent_id": TYPED_ID,
        "subreddit": TEXT,
        "author": TEXT,
        "score": INTEGER,
        "created_utc": TIME,
    },
    renamed={"body": "text", "link_id": "submission_id"},
)
SUBMISSIONS = RecordKind(
    SUBMISSION_PREFIX,
    SUBMISSION,
    fields={
        "id": TEXT,
        "author": TEXT,
        "author_created_utc": TIME,
        "created_utc": TIME,
        "domain": TEXT,
        "is_original_content": FLAG,
        "is_self": FLAG,
        "name": TEXT,
        "num_comments": INTEGER,
        "num_crossposts": INTEGER,
        "over_18": FLAG,
        "pinned": FLAG,
        "score": INTEGER,
        "subreddit": TEXT,
        "subreddit_id": TEXT,
        "subreddit_subscribers": INTEGER,
        "subreddit_type": TEXT,
        "thumbnail": TEXT,
        "title": TEXT,
        "total_awards_received": INTEGER,
        "upvote_ratio": NUMBER,
        "url": TEXT,
        "url_overridden_by_dest": TEXT,
        "view_count": INTEGER,
    },
    renamed={"over_18": "over18"},
)
KINDS = (COMMENTS, SUBMISSIONS)


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def is_bad() -> Column:
    return F.col("outcome").isin(MALFORMED, EMPTY_ID, BAD_EPOCH)


def decode(dumps: Dumps, kind: RecordKind) -> DataFrame:
    """Parse each dump line of `kind`, adding `is_decoded` and one raw column per key.

    No cleaning is applied: missing keys are null, and timestamps remain strings.
    """
    return _parse_lines(dumps, kind, kind.may_be_respelled)


def fill_defaults(decoded: DataFrame, kind: RecordKind) -> DataFrame:
    """Replace missing and null values with an empty string, zero or false."""
    return decoded.fillna(
        {key: field_type.default for key, field_type in kind.fields.items()}
    )


def classify_lines(dumps: Dumps, kind: RecordKind) -> DataFrame:
    """Return each dump line of `kind` with its validation `outcome` and cleaned columns."""
    filled = fill_defaults(_parse_lines(dumps, kind, kind.may_clean_wrongly), kind)
    cleaned = filled.select(*DUMP_ORDER, "line", "is_decoded", *kind.cleaned_columns)
    return cleaned.withColumn("outcome", kind.outcome).drop("is_decoded")


def accepted(classified: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the file name, line number and cleaned columns of the accepted lines of `kind`."""
    accepted_lines = classified.where(has_prefix(kind.prefix) & is_accepted())
    return accepted_lines.selectExpr(*DUMP_ORDER, *kind.columns)


def rejected(classified: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with their rejection `reason`."""
    return classified.where(is_bad()).select(
        *DUMP_ORDER, "line", F.col("outcome").alias("reason")
    )


def read_records(dumps: Dumps, kind: RecordKind) -> DataFrame:
    """Return the cleaned records of `kind`, keeping duplicates and skipping invalid lines."""
    return accepted(classify_lines(dumps, kind), kind)


def _parse_lines(dumps: Dumps, kind: RecordKind, needs_reparse: Column) -> DataFrame:
    """Parse every line, then recover the original values for the few matching `needs_reparse`."""
    lines = dumps.where(has_prefix(kind.prefix)).lines()
    parsed = with_parsed_json(lines, "parsed", F.col("line"), kind.json_schema)
    # The generators stop Spark from recomputing the two structs for every field access.
    records = parsed.select(
        *DUMP_ORDER, "line", F.explode(F.array("parsed")).alias("record")
    )
    raw_values = F.when(
        F.col("is_doubtful"), extract_raw_values(F.col("line"), kind.string_keys)
    )
    return (
        records.withColumn("is_doubtful", needs_reparse)
        .withColumn("spelled", F.explode(F.array(raw_values)))
        .select(
            *DUMP_ORDER,
            "line",
            F.isnotnull("record").alias("is_decoded"),
            *kind.raw_columns,
        )
    )


def _may_be_reformatted(value: Column) -> Column:
    # These comparisons are far cheaper than the regex and exclude values that start with a letter.
    is_candidate = (value < ":") | value.startswith("[") | value.startswith("{")
    return is_candidate & value.rlike(_REFORMATTED_PATTERN)


def _may_lose_epoch_precision(time: Column) -> Column:
    """Return whether parsing a timestamp as a double may have changed its whole seconds.

    This happens only if the value is very large or a run of nines rounds it up.
    """
    return time.contains(".") & (F.col("line").contains("999") | time.rlike(r"E\d\d"))

"""Parse raw CSV files into typed rows and report rejected lines.

The input is a DataFrame of lines: ``line_id`` (unique, in line order), ``file_name`` and ``line``.
Each line is one record and each file's first line is its header, so files may reorder, add or
omit columns. Parsing is distributed, so a large file is split across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from shelfcast.functions.csv_fields import split_record, token_to_null
from shelfcast.functions.numbers import parse_decimal, parse_integer
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import with_running_totals
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import repartition_across_cores

TRAIN, TEST = "train", "test"
LINE_CLASSES = ("empty", "bad_quote", "long", "short", "full")
ACCEPTED_CLASSES = ("short", "full")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files in a directory as lines, assigning IDs ordered by file name and position in the file."""
    block_keys = ["file_name", "block_start"]
    # Each task assigns IDs in read order; materialize them so they cannot change on recomputation.
    lines_df = materialize(
        spark.read.text(input_dir).select(
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line"),
        )
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.min("read_order").alias("first_read")
    )
    offsets_df = with_running_totals(
        block_stats_df, [], block_keys, col("lines")
    ).select(*block_keys, (col("before") - col("first_read")).alias("shift"))
    joined_df = Lookup.store(offsets_df, block_keys).attach(lines_df)
    return joined_df.select(
        (col("read_order") + col("shift")).alias("line_id"), "file_name", "line"
    )


def accepted_rows(outcomes_df: DataFrame) -> DataFrame:
    """Return the typed rows from the output of ``CsvFiles.outcomes``."""
    return outcomes_df.filter(col("reason").isNull()).drop("line", "reason")


def rejected_lines(outcomes_df: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of ``CsvFiles.outcomes``."""
    return outcomes_df.filter(col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )


def _split_name() -> Column:
    return when(col("file_name").startswith(TRAIN), TRAIN).otherwise(TEST)


def _lowercase_name_array(names: Sequence[str]) -> Column:
    return array(*(lit(name.lower()) for name in names)).cast("array<string>")


@dataclass(frozen=True)
class CsvLayout:
    """Expected schema of the CSV files.

    Files whose name starts with 'train' should have every column in ``schema``; the others omit
    ``target``. A file missing any ``required`` column is rejected. Column names are case-insensitive.
    """

    schema: str
    required: tuple[str, ...]
    target: str

    @property
    def fields(self) -> list[StructField]:
        """The fields parsed from the DDL schema."""
        return StructType.fromDDL(self.schema).fields


class CsvFiles:
    """Parses and validates a DataFrame of CSV lines using each file's header."""

    def __init__(self, lines_df: DataFrame, layout: CsvLayout):
        self.lines = lines_df
        self.layout = layout
        self.headers = Lookup.store(self._read_headers(), ["file_name"])

    def _read_headers(self) -> DataFrame:
        """Return each file's header line ID, header fields, schema column positions and missing columns."""
        first_lines_df = self.lines.groupBy("file_name").agg(
            F.min("line_id").alias("header_id"), min_by("line", "line_id").alias("line")
        )
        headers_df = first_lines_df.select(
            "file_name",
            "header_id",
            coalesce(split_record(col("line")), _lowercase_name_array([])).alias(
                "header"
            ),
        ).withColumn("names", transform("header", lambda name: lower(name)))
        schema_columns = [field.name for field in self.layout.fields]
        non_target_columns = [
            name for name in schema_columns if name != self.layout.target
        ]
        expected_columns = when(
            _split_name() == TRAIN, _lowercase_name_array(schema_columns)
        ).otherwise(_lowercase_name_array(non_target_columns))
        return headers_df.select(
            "file_name",
            "header_id",
            "header",
            array_join(array_sort(array_except(expected_columns, "names")), ",").alias(
                "missing_columns"
            ),
            (
                size(array_except(_lowercase_name_array(self.layout.required), "names"))
                == 0
            ).alias("accepted"),
            *(
                array_position("names", name.lower())
                .cast("int")
                .alias(f"place_of_{name}")
                for name in schema_columns
            ),
        )

    def _classified(self) -> DataFrame:
        """Return every line with its parsed ``fields`` and its ``line_class``."""
        # Using a generator (explode) instead of a projection keeps Catalyst from inlining the
        # parser into every downstream filter and evaluating it several times per line.
        records_df = self.headers.attach(repartition_across_cores(self.lines))
        records_df = records_df.withColumn(
            "fields", explode(array(split_record(col("line"))))
        )
        field_count_diff = size("fields") - size("header")
        line_class = (
            when(col("line_id") == col("header_id"), "header")
            .when(col("line") == "", "empty")
            .when(col("fields").isNull(), "bad_quote")
            .when(field_count_diff > 0, "long")
            .when(field_count_diff < 0, "short")
            .otherwise("full")
        )
        return records_df.withColumn("line_class", line_class)

    def _accepted(self) -> DataFrame:
        return self._classified().filter(
            col("accepted") & col("line_class").isin(*ACCEPTED_CLASSES)
        )

    def outcomes(self) -> DataFrame:
        """Parse each line once, returning its typed values or a rejection ``reason`` and the raw ``line``.

        Absent fields, missing-value tokens and unparseable numbers become null. All lines of a rejected file
        are rejected. Empty lines and headers in accepted files are dropped and not treated as errors.
        """

        def parse_field(field: StructField) -> Column:
            raw_value = get("fields", col(f"place_of_{field.name}") - 1)
            if isinstance(field.dataType, IntegralType):
                return parse_integer(raw_value)
            return (
                parse_decimal(raw_value)
                if isinstance(field.dataType, FractionalType)
                else token_to_null(raw_value)
            )

        missing_required = array_intersect(
            _lowercase_name_array(self.layout.required), split("missing_columns", ",")
        )
        reason = (
            when(
                ~col("accepted"),
                concat(lit("file lacks "), array_join(missing_required, ", ")),
            )
            .when(col("line_class") == "bad_quote", "invalid quoting")
            .when(col("line_class") == "long", "more fields than the header")
        )
        is_rejected = col("reason").isNotNull()
        validated_df = self._classified().withColumn("reason", reason)
        return validated_df.filter(
            is_rejected | col("line_class").isin(*ACCEPTED_CLASSES)
        ).select(
            "line_id",
            "file_name",
            _split_name().alias("split_name"),
            *(
                parse_field(field).try_cast(field.dataType).alias(field.name)
                for field in self.layout.fields
            ),
            when(is_rejected, col("line")).alias("line"),
            "reason",
        )

    def rows(self) -> DataFrame:
        """Return one typed row per accepted line."""
        return accepted_rows(self.outcomes())

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return rejected_lines(self.outcomes())

    def audit(self) -> DataFrame:
        """Report each file's missing columns, whether it is accepted, and its line counts by class."""
        count_exprs = [
            count_if(col("line_class") == name).alias(f"{name}_lines")
            for name in LINE_CLASSES
        ]
        files_df = self.headers.table.select("file_name", "missing_columns", "accepted")
        return files_df.join(
            self._classified().groupBy("file_name").agg(*count_exprs),
            "file_name",
            "left",
        ).fillna(0)

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) that fits all values of each column in each file.

        Missing-value tokens do not make a column a string, but they do widen bigint to double.
        """
        cells_df = self._accepted().select(
            "file_name", "fields", posexplode("header").alias("index", "column_name")
        )
        value = token_to_null(get("fields", col("index")))
        type_rank = (
            when(value.isNull(), 1)
            .when(parse_integer(value).isNotNull(), 0)
            .when(parse_decimal(value).isNotNull(), 1)
            .otherwise(2)
        )
        return cells_df.groupBy(
            "file_name", (col("index") + 1).alias("position"), "column_name"
        ).agg(
            get(
                _lowercase_name_array(["bigint", "double", "string"]), F.max(type_rank)
            ).alias("inferred_type"),
            count_if(value.isNull()).alias("missing_values"),
        )

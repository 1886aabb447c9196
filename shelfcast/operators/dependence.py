"""Contingency tables and chi-square tests of independence.

Tables are stored in long format, one row per non-empty cell, because a high-cardinality column such
as price has about as many categories as rows. Marginal totals are joined as lookups rather than summed
over a window, since one category can span a large fraction of the cells and skew the partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.types import FractionalType

from shelfcast.concurrency import map_jobs
from shelfcast.functions.distributions import chi_square_tail
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import ROW_ID, get_data_columns, create_local_table

YATES_CORRECTION = 0.5
# Predictor values of any type are stored in these two columns.
ROW_CATEGORY_COLUMNS = ["text", "number"]


def _count_cells(table: DataFrame, *columns: str) -> DataFrame:
    return table.dropna(subset=columns).groupBy(*columns).agg(count("*").alias("n"))


def _marginal_totals(
    cells: DataFrame, keys: Sequence[str], output_column: str
) -> Lookup:
    return Lookup.store(cells.groupBy(*keys).agg(F.sum("n").alias(output_column)), keys)


def crosstab(table: DataFrame, row: str, column: str) -> DataFrame:
    """Cross-tabulate two columns, returning ``n``, ``row_total`` and ``column_total`` for each non-empty cell."""
    cells = materialize(_count_cells(table, row, column))
    marginal_specs = [([row], "row_total"), ([column], "column_total")]
    joined = cells
    for marginal in map_jobs(
        table.sparkSession, lambda spec: _marginal_totals(cells, *spec), marginal_specs
    ):
        joined = marginal.attach(joined, keys_from=cells)
    return joined.select(row, column, "n", "row_total", "column_total")


def row_shares(
    table: DataFrame, target: str, predictors: Sequence[str], empty_cells: bool = True
) -> DataFrame:
    """Return the distribution of the target's categories for each predictor value.

    ``empty_cells`` includes zero-count combinations, so it is best suited to a low-cardinality target.
    """
    row_keys = ["predictor", "predictor_value"]
    # Adding zero normalises -0.0 to 0.0, which would otherwise become a separate category when cast to string.
    normalized = table.withColumns(
        {name: col(name) + 0 for name in get_data_columns(table, FractionalType)}
    )
    stringified = normalized.select(
        target, *(col(name).cast("string") for name in predictors)
    )
    cells = materialize(
        _count_cells(
            stringified.unpivot(target, list(predictors), *row_keys), *row_keys, target
        )
    )
    if empty_cells:
        categories = Lookup.store(
            cells.select("predictor", target).distinct(), ["predictor"]
        )
        totals = cells.groupBy(*row_keys).agg(F.sum("n").alias("row_total"))
        cells = (
            categories.attach(totals)
            .join(cells, [*row_keys, target], "left")
            .fillna(0, ["n"])
        )
    else:
        cells = _marginal_totals(cells, row_keys, "row_total").attach(cells)
    return cells.select(
        *row_keys, target, "n", (col("n") / col("row_total")).alias("share")
    )


def _chi_square_cell_terms(
    table: DataFrame,
    column_totals: Lookup,
    strata: Sequence[str],
    predictors: Sequence[str],
) -> DataFrame:
    """Return the row category, ``n`` and n^2 / column total for each predictor and non-empty cell."""
    fractional_columns = set(get_data_columns(table, FractionalType))

    def build_observation(index: int, name: str) -> Column:
        text, number = (
            (lit(""), col(name)) if name in fractional_columns else (col(name), lit(0))
        )
        fields = text.cast("string").alias("text"), number.cast("double").alias(
            "number"
        )
        return struct(
            lit(index).alias("test"),
            *fields,
            col(f"_total_{index}").alias("column_total"),
        )

    observations = inline(
        array(
            *(build_observation(index, name) for index, name in enumerate(predictors))
        )
    )
    n = count("*")
    return (
        column_totals.attach(table)
        .select(*column_totals.keys, observations)
        .dropna(subset=ROW_CATEGORY_COLUMNS)
        .groupBy("test", *ROW_CATEGORY_COLUMNS, *column_totals.keys)
        .agg(n.alias("n"), (n / F.max("column_total") * n).alias("term"))
        .select(*strata, "test", *ROW_CATEGORY_COLUMNS, "n", "term")
    )


def _chi_square(
    table: DataFrame, strata: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Run one chi-square test against the target per stratum and predictor; ``test`` is the predictor's index.

    With row totals R, column totals C and N rows, the sum of (O - E)^2 / E over all cells,
    including empty ones, equals N * (sum of O^2 / (R * C) - 1), which needs only the non-empty
    cells. In a 2x2 table |O - E| is the same for every cell, so Yates' correction reduces to
    a shift of the statistic's square root.
    """
    test_keys = [*strata, "test"]
    valid_rows = table.select(ROW_ID, *strata, target, *predictors).dropna(
        subset=[*strata, target]
    )
    total_columns = {f"_total_{index}": name for index, name in enumerate(predictors)}
    counts = valid_rows.groupBy(*strata, target).agg(
        *(count(name).alias(alias) for alias, name in total_columns.items())
    )
    column_totals = Lookup.store(counts, [*strata, target])
    row_stats = (
        _chi_square_cell_terms(valid_rows, column_totals, strata, predictors)
        .groupBy(*test_keys, *ROW_CATEGORY_COLUMNS)
        .agg(F.sum("n").alias("row_total"), F.sum("term").alias("row_sum"))
        .groupBy(*test_keys)
        .agg(
            F.sum("row_total").alias("n"),
            (count("*") - 1).alias("row_dof"),
            F.sum(1 / col("row_total")).alias("row_inverses"),
            F.sum(col("row_sum") / col("row_total")).alias("association"),
        )
    )
    column_stats = (
        column_totals.table.select(
            *strata, posexplode(array(*total_columns)).alias("test", "column_total")
        )
        .filter(col("column_total") > 0)
        .groupBy(*test_keys)
        .agg(
            (count("*") - 1).alias("column_dof"),
            F.sum(1 / col("column_total")).alias("column_inverses"),
        )
    )
    n = col("n").cast("double")
    dof = col("row_dof").cast("double") * col("column_dof")
    pearson = greatest(n * (col("association") - 1), lit(0.0))
    yates_shift = YATES_CORRECTION * sqrt(
        n * col("row_inverses") * col("column_inverses")
    )
    corrected = greatest(sqrt(pearson) - yates_shift, lit(0.0)) ** 2
    statistic = when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(pearson)
    return row_stats.join(column_stats, test_keys).select(
        *test_keys,
        "n",
        try_multiply("row_dof", "column_dof").alias("dof"),
        statistic.alias("statistic"),
        chi_square_tail(statistic, dof).alias("p_value"),
    )


def stratified_chi_square(
    table: DataFrame, stratum: str, row: str, column: str
) -> DataFrame:
    """Test two columns for independence within each value of ``stratum``. Missing values must be null."""
    return _chi_square(table, [stratum], column, [row]).drop("test")


def screen_dependencies(
    table: DataFrame, predictors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Test every target for independence from each of its predictors. Missing values must be null."""

    def run_tests(target: str) -> DataFrame:
        return _chi_square(table, [], target, predictors[target]).withColumn(
            "target", lit(target)
        )

    spark = table.sparkSession
    pairs = [
        (target, index, name)
        for target, names in predictors.items()
        for index, name in enumerate(names)
    ]
    return (
        create_local_table(spark, pairs, "target string, test int, predictor string")
        .join(
            reduce(DataFrame.unionByName, map_jobs(spark, run_tests, predictors)),
            ["target", "test"],
            "left",
        )
        .withColumn("dof", when(isnotnull("n"), col("dof")).otherwise(0))
        .fillna({"n": 0, "statistic": 0.0, "p_value": 1.0})
        .drop("test")
    )

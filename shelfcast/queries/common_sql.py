"""Shared builders for the DuckDB reference SQL, which applies each rule as a separate, explicit step."""

from shelfcast.plans.retail import COLUMN_TYPES, FEATURES, PREDICTORS

TEXT_COLUMNS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "string"]
DOUBLE_COLUMNS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "double"]
TARGET_PREDICTOR_PAIRS = [
    (target, predictor)
    for target, predictors in PREDICTORS.items()
    for predictor in predictors
]
RAW_SPLITS = {
    "train": ("shelf_train", list(COLUMN_TYPES)),
    "test": ("shelf_test", list(FEATURES)),
}

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"

RELABELLED_FAT = """CASE WHEN starts_with(item_identifier, 'NC') THEN 'Inedible'
    WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
    WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END"""


def union_all(statements) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def parse_finite_number(text: str) -> str:
    """Build an expression that casts text to a double, or returns null if it is not a finite decimal."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_formatted_number(column: str) -> str:
    """Build an expression that trims whitespace, removes commas and parses the column as a double."""
    return parse_finite_number(
        f"replace(regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), ',', '')"
    )


def nan_to_null(table: str, labelled: bool = True) -> str:
    """Build a subquery that replaces NaN with null."""
    replacements = [
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in DOUBLE_COLUMNS
        if labelled or name in FEATURES
    ]
    return f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {table})"


def mark_missing(table: str, labelled: bool = True) -> str:
    """Build a subquery that replaces NaN and zero visibility with null."""
    return f"(SELECT * REPLACE (nullif(item_visibility, 0) AS item_visibility) FROM {nan_to_null(table, labelled)})"


def group_statistic(
    statistic: str, table: str, column: str, keys: list[str], min_rows: int = 1
) -> str:
    """Build a subquery that aggregates the column's non-null values by ``keys``.

    It returns the keys, the statistic as ``v`` and, except for the mode, the row count as ``n``.
    """
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in [column, *keys])
    partition_keys = ", ".join(["'all'", *keys])
    select_keys = ", ".join(["1 AS one", *keys])
    if statistic == "mode":
        return f"""(SELECT {select_keys}, {column} AS v FROM {table} WHERE {not_null_filter} GROUP BY {', '.join([*keys, column])}
            QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY count(*) DESC, {column}) = 1)"""
    agg_expr, having_condition = {
        "first": (f"arg_min({column}, row_id)", "true"),
        "unanimous": (f"min({column})", f"count(DISTINCT {column}) = 1"),
        "median": (f"median({column})", f"count(*) >= {min_rows}"),
    }[statistic]
    return f"(SELECT {select_keys}, {agg_expr} AS v, count(*) AS n FROM {table} WHERE {not_null_filter} GROUP BY ALL HAVING {having_condition})"


def with_source_columns(table: str) -> str:
    """Build a subquery that adds a provenance column for each of the three imputed columns."""
    source_exprs = [
        f"if({column} IS NULL, 'missing', 'given') AS {column}_source"
        for column in PREDICTORS
    ]
    return f"(SELECT *, {', '.join(source_exprs)} FROM {table})"


def filled(
    table: str, teacher: str, column: str, statistic: str, levels: dict[str, list[str]]
) -> str:
    """Build a subquery that imputes the column from group statistics of ``teacher``, trying ``levels`` in order."""
    joins, fill_values, source_cases = [], [], []
    for index, (level_name, keys) in enumerate(levels.items()):
        lookup = group_statistic(
            statistic, teacher, column, keys, min_rows=3 if len(keys) == 2 else 1
        )
        join_condition = " AND ".join(
            ["true", *(f"t.{key} = m{index}.{key}" for key in keys)]
        )
        joins.append(f"LEFT JOIN {lookup} m{index} ON {join_condition}")
        fill_values.append(f"m{index}.v")
        source_cases.append(
            f"WHEN t.{column} IS NULL AND m{index}.v IS NOT NULL THEN '{level_name}'"
        )
    return f"""(SELECT t.* REPLACE (coalesce(t.{column}, {', '.join(fill_values)}) AS {column},
        CASE {' '.join(source_cases)} ELSE t.{column}_source END AS {column}_source)
        FROM {table} t {' '.join(joins)})"""


def build_fill_ctes(
    prefix: str, table: str, steps: list[tuple], teacher: str | None = None
) -> str:
    """Build numbered CTEs: ``<prefix>0`` for the input table, then one per imputation step.

    Statistics are computed from the CTEs prefixed with ``teacher``, which defaults to ``prefix``.
    """
    ctes = [f"{prefix}0 AS MATERIALIZED {with_source_columns(table)}"]
    for index, step in enumerate(steps):
        step_sql = filled(f"{prefix}{index}", f"{teacher or prefix}{index}", *step)
        ctes.append(f"{prefix}{index + 1} AS MATERIALIZED {step_sql}")
    return ",\n".join(ctes)


def unanimous_step(column: str) -> tuple:
    """Return the step that imputes a column from predictor groups with exactly one distinct non-null value."""
    return column, "unanimous", {name: [name] for name in PREDICTORS[column]}


SIZE_MODE_STEP = "outlet_size", "mode", {"key_mode": ["outlet_identifier"]}
WEIGHT_MODE_STEP = "item_weight", "mode", {"key_mode": ["item_identifier"]}
OVERALL_MODE_STEP = "item_weight", "mode", {"overall_mode": []}
MEDIAN_STEP = (
    "item_visibility",
    "median",
    {
        "pair_median": ["item_identifier", "outlet_identifier"],
        "outlet_median": ["outlet_identifier"],
    },
)
CLEANING_STEPS = [
    SIZE_MODE_STEP,
    WEIGHT_MODE_STEP,
    unanimous_step("outlet_size"),
    unanimous_step("item_weight"),
    OVERALL_MODE_STEP,
    unanimous_step("item_visibility"),
    MEDIAN_STEP,
]


def relabel_fat_content(table: str) -> str:
    """Build a subquery that normalizes an imputed table's fat content labels and drops its provenance columns."""
    source_columns = ", ".join(f"{column}_source" for column in PREDICTORS)
    return f"(SELECT * EXCLUDE ({source_columns}) REPLACE ({RELABELLED_FAT} AS item_fat_content) FROM {table})"


def category_codes(table: str) -> str:
    """Build a subquery returning ``column_name``, ``value``, ``code`` and ``n`` for all string columns."""
    return (
        "("
        + union_all(
            f"""SELECT '{name}' AS column_name, {name} AS value, row_number() OVER (ORDER BY {name}) - 1 AS code,
            count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
            for name in TEXT_COLUMNS
        )
        + ")"
    )


def encode_categories(table: str, teacher: str) -> str:
    """Build a subquery that encodes string columns with codes fitted on ``teacher`` and casts the year to double."""
    code_exprs = [
        f"""CASE WHEN t.{name} IS NOT NULL THEN coalesce(d{index}.code,
            (SELECT count(DISTINCT {name}) FROM {teacher})) END::DOUBLE AS {name}"""
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    joins = [f"""LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
            FROM (SELECT DISTINCT {name} AS v FROM {teacher} WHERE {name} IS NOT NULL)) d{index}
            ON t.{name} = d{index}.v""" for index, name in enumerate(TEXT_COLUMNS)]
    year_expr = "t.outlet_establishment_year::DOUBLE AS outlet_establishment_year"
    return f"(SELECT t.* REPLACE ({', '.join(code_exprs)}, {year_expr}) FROM {table} t {' '.join(joins)})"

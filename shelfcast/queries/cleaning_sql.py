"""DuckDB reference SQL for the queries in ``cleaning``."""

from shelfcast.plans.retail import COLUMN_TYPES, PREDICTORS
from shelfcast.queries.common_sql import (
    CLEANING_STEPS,
    DOUBLE_COLUMNS,
    RAW_SPLITS,
    RELABELLED_FAT,
    encode_categories,
    build_fill_ctes,
    parse_formatted_number,
    mark_missing,
    relabel_fat_content,
    union_all,
)
from shelfcast.queries.ingest_sql import CSV_SCAN

_LAST_STEP = len(CLEANING_STEPS)
_TRAIN_FILL_CTES = build_fill_ctes("train", mark_missing("shelf_train"), CLEANING_STEPS)
_STEPS_BY_STAGE = {1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 7}


def repaired(cte_name: str, table: str) -> str:
    """Build CTEs that impute the table from its own statistics and relabel it, ending in ``cte_name``."""
    return f"{build_fill_ctes(cte_name, table, CLEANING_STEPS)}, {cte_name} AS MATERIALIZED {relabel_fat_content(f'{cte_name}{_LAST_STEP}')}"


CLEAN_TRAIN_TABLE = f"WITH {repaired('train', mark_missing('shelf_train'))} FROM {encode_categories('train', 'train')}"

CLEAN_TEST_TABLE = f"WITH {repaired('test', mark_missing('shelf_test', labelled=False))} FROM {encode_categories('test', 'test')}"

CLEAN_CSV_FILES = f"""
WITH scanned AS MATERIALIZED (SELECT * EXCLUDE file_name FROM ({CSV_SCAN})),
{repaired('train', mark_missing("(FROM scanned WHERE split_name = 'train')"))},
{repaired('test', mark_missing("(FROM scanned WHERE split_name = 'test')"))}
FROM {encode_categories('train', 'train')}
UNION ALL SELECT * REPLACE (NULL AS item_outlet_sales) FROM {encode_categories('test', 'test')}"""

NULL_COUNTS_BY_STAGE = f"WITH {_TRAIN_FILL_CTES} " + union_all(
    f"SELECT {stage} AS stage, '{name}' AS column_name, count(*) - count({name}) AS missing_rows FROM train{num_steps}"
    for stage, num_steps in _STEPS_BY_STAGE.items()
    for name in COLUMN_TYPES
)

FILL_PROVENANCE = f"""
WITH {_TRAIN_FILL_CTES}
SELECT row_id, outlet_size, outlet_size_source AS size_source, item_weight, item_weight_source AS weight_source,
    item_visibility, item_visibility_source AS visibility_source
FROM train{_LAST_STEP}"""

# Mask about 1/8 of the rows: those whose MD5 hex digest starts with 0 or 1.
_IS_MASKED = "md5('holdout:42:' || row_id) < '2'"
_MASKS = ", ".join(f"if({_IS_MASKED}, NULL, {name}) AS {name}" for name in PREDICTORS)
_MASKED_FILL_CTES = build_fill_ctes(
    "masked", f"(SELECT * REPLACE ({_MASKS}) FROM truth)", CLEANING_STEPS
)

FILL_ACCURACY = (
    f"WITH truth AS MATERIALIZED {mark_missing('shelf_train')}, {_MASKED_FILL_CTES} "
    + union_all(
        f"""SELECT '{name}' AS target, {name}_source AS source, count(*) AS hidden_rows,
            count(*) FILTER (guess.{name} = truth.{name}) AS exact_rows,
            {f'avg(abs(guess.{name} - truth.{name}))' if name in DOUBLE_COLUMNS else 'NULL::DOUBLE'} AS mae
        FROM masked{_LAST_STEP} guess JOIN truth USING (row_id)
        WHERE {_IS_MASKED} AND truth.{name} IS NOT NULL GROUP BY source"""
        for name in PREDICTORS
    )
)

FILL_TEST_FROM_TRAIN = f"""
WITH {_TRAIN_FILL_CTES}, {build_fill_ctes('test', mark_missing('shelf_test', labelled=False), CLEANING_STEPS, teacher='train')}
FROM {relabel_fat_content(f'test{_LAST_STEP}')}"""

SENTINEL_TO_NULL = """
SELECT row_id, if(isnan(item_visibility), NULL, nullif(item_visibility, 0)) AS item_visibility,
    coalesce(shelf_train.item_visibility = 0, false) AS was_zero
FROM shelf_train"""

COERCE_NUMERIC = f"SELECT row_id, {', '.join(f'{parse_formatted_number(name)} AS {name}' for name in DOUBLE_COLUMNS)} FROM shelf_text"

FIX_FAT_CONTENT = f"SELECT row_id, item_identifier, {RELABELLED_FAT} AS item_fat_content FROM shelf_train"


def _needs_double_sql(columns: list[str]) -> str:
    double_columns = [name for name in DOUBLE_COLUMNS if name in columns]
    precision_loss_checks = [
        f"(isfinite({name}) AND abs({name} - {name}::FLOAT) > 1e-5)"
        for name in double_columns
    ]
    return " OR ".join(
        [
            *precision_loss_checks,
            "outlet_establishment_year::FLOAT::HUGEINT <> outlet_establishment_year",
        ]
    )


PRECISION_CAST = union_all(
    f"""SELECT '{split}' AS split_name, row_id,
        if(bool_or({_needs_double_sql(columns)}) OVER (), 'double', 'float') AS float_type,
        outlet_establishment_year::DOUBLE AS outlet_establishment_year FROM {table}"""
    for split, (table, columns) in RAW_SPLITS.items()
)

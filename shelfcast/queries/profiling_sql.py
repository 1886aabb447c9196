"""DuckDB statements for the queries in ``profiling``."""

from shelfcast.plans.retail import ENTITY_KEYS, PREDICTORS
from shelfcast.queries.common_sql import (
    DOUBLE_COLUMNS,
    TARGET_PREDICTOR_PAIRS,
    RAW_SPLITS,
    TEXT_COLUMNS,
    group_statistic,
    mark_missing,
    union_all,
)

_TRAIN_CTE = f"train AS MATERIALIZED {mark_missing('shelf_train')}"


def _text_and_number_columns(column: str, value_expr: str, prefix: str) -> str:
    text_expr, number_expr = (
        (value_expr, "NULL") if column in TEXT_COLUMNS else ("NULL", value_expr)
    )
    return f"{text_expr}::VARCHAR AS {prefix}_text, {number_expr}::DOUBLE AS {prefix}_number"


def _as_text(column: str) -> str:
    return (
        column
        if column in TEXT_COLUMNS
        else f"replace(({column} + 0)::VARCHAR, 'inf', 'Infinity')"
    )


NULL_COUNTS = union_all(
    f"""SELECT '{split}' AS split_name, '{name}' AS column_name, count(*) - count({name}) AS missing_rows,
        count(*) AS total_rows FROM {mark_missing(table, labelled=split == 'train')}"""
    for split, (table, columns) in RAW_SPLITS.items()
    for name in columns
)

KEY_CONFLICTS = f"WITH {_TRAIN_CTE} " + union_all(
    f"""SELECT '{target}' AS target, {key} AS key_value, count(DISTINCT {target}) AS distinct_values
        FROM train WHERE {key} IS NOT NULL GROUP BY {key} HAVING distinct_values > 1"""
    for target, key in ENTITY_KEYS.items()
)

DETERMINISTIC_MAPS = f"WITH {_TRAIN_CTE} " + union_all(
    f"""SELECT '{target}' AS target, '{predictor}' AS predictor, {_text_and_number_columns(predictor, predictor, 'key')},
        {_text_and_number_columns(target, 'v', 'value')}, n AS support
        FROM {group_statistic('unanimous', 'train', target, [predictor])}"""
    for target, predictor in TARGET_PREDICTOR_PAIRS
)

MIXED_GROUP_REPORT = f"WITH {_TRAIN_CTE} " + union_all(
    f"""WITH mixed AS (
            SELECT {predictor} AS k, count(*) - count({target}) AS gaps, row_number() OVER (ORDER BY {predictor}) AS r
            FROM train WHERE {predictor} IS NOT NULL GROUP BY {predictor} HAVING count(DISTINCT {target}) > 1)
        SELECT '{target}' AS target, '{predictor}' AS predictor, coalesce(r, 0)::INT AS sample_rank,
            {_text_and_number_columns(predictor, 'k', 'sample')}, (SELECT count(*) FROM mixed) AS mixed_groups,
            (SELECT coalesce(sum(gaps), 0)::BIGINT FROM mixed) AS missing_in_mixed, missing_total
        FROM (SELECT count(*) - count({target}) AS missing_total FROM train) LEFT JOIN mixed ON r <= 10"""
    for target, predictor in TARGET_PREDICTOR_PAIRS
)

CROSSTAB = f"""
WITH {_TRAIN_CTE}
SELECT item_type, item_weight, count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY item_type))::BIGINT AS type_total,
    (sum(count(*)) OVER (PARTITION BY item_weight))::BIGINT AS weight_total
FROM train WHERE item_type IS NOT NULL AND item_weight IS NOT NULL GROUP BY item_type, item_weight"""

CROSSTAB_ROW_SHARE = union_all(
    f"""SELECT '{predictor}' AS predictor, {predictor}::VARCHAR AS predictor_value, s AS outlet_size,
            count(*) FILTER (shelf_train.outlet_size = s) AS n, n / count(*) AS share
        FROM shelf_train, (SELECT DISTINCT outlet_size AS s FROM shelf_train WHERE {predictor} IS NOT NULL)
        WHERE {predictor} IS NOT NULL AND shelf_train.outlet_size IS NOT NULL AND s IS NOT NULL
        GROUP BY {predictor}, s"""
    for predictor in PREDICTORS["outlet_size"]
)

WEIGHT_ROW_SHARE = f"WITH {_TRAIN_CTE} " + union_all(
    f"""SELECT '{predictor}' AS predictor, {_as_text(predictor)} AS predictor_value, item_weight, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY {predictor}) AS share
        FROM train WHERE {predictor} IS NOT NULL AND item_weight IS NOT NULL GROUP BY {predictor}, item_weight"""
    for predictor in PREDICTORS["item_weight"]
)

FLOAT32_LOSS_PROFILE = union_all(
    f"""SELECT '{split}' AS split_name, '{name}' AS column_name, max(abs({name} - {name}::FLOAT)) AS max_loss,
        coalesce(max_loss <= 1e-5, true) AS fits_float FROM {table} WHERE isfinite({name})"""
    for split, (table, columns) in RAW_SPLITS.items()
    for name in DOUBLE_COLUMNS
    if name in columns
)

DECIMAL_PROFILE = union_all(f"""SELECT '{name}' AS column_name,
        CASE WHEN isfinite({name}) THEN
            length(rtrim(split_part({name}::VARCHAR::DECIMAL(38, 20)::VARCHAR, '.', 2), '0'))::INT END AS decimals,
        count(*) AS n FROM shelf_train GROUP BY ALL""" for name in DOUBLE_COLUMNS)

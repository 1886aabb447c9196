"""DuckDB statements for the queries in ``filling``."""

from shelfcast.plans.retail import PREDICTORS
from shelfcast.queries.common_sql import (
    MEDIAN_STEP,
    OVERALL_MODE_STEP,
    SIZE_MODE_STEP,
    WEIGHT_MODE_STEP,
    build_fill_ctes,
    parse_formatted_number,
    group_statistic,
    mark_missing,
    unanimous_step,
    union_all,
)

_TRAIN = mark_missing("shelf_train")
_PARSED_DIRTY_TABLE = f"""(SELECT * REPLACE (nullif({parse_formatted_number('item_visibility')}, 0) AS item_visibility)
    FROM shelf_text)"""
_UNANIMOUS_CTES = build_fill_ctes(
    "t", _TRAIN, [unanimous_step(column) for column in PREDICTORS]
)
_LEVEL_KEYS = {
    "pair": ["item_identifier", "outlet_identifier"],
    "item": ["item_identifier"],
    "outlet": ["outlet_identifier"],
    "outlet_type": ["outlet_type"],
    "global": [],
}


def _median_fill_ctes(table: str, *levels: str) -> str:
    return build_fill_ctes(
        "t",
        table,
        [
            (
                "item_visibility",
                "median",
                {level: _LEVEL_KEYS[level] for level in levels},
            )
        ],
    )


def _level_medians(level: str) -> str:
    return group_statistic(
        "median",
        _TRAIN,
        "item_visibility",
        _LEVEL_KEYS[level],
        min_rows=3 if level == "pair" else 1,
    )


def _fill_source(column: str) -> str:
    return f"nullif(nullif({column}_source, 'given'), 'missing')"


KEY_LOOKUP = f"""
SELECT item_identifier, item_weight, row_id AS source_row_id FROM {_TRAIN}
WHERE item_identifier IS NOT NULL AND item_weight IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_identifier ORDER BY row_id) = 1"""

_FIRST_VALUE_STEPS = [
    (column, "first", levels)
    for column, _, levels in (SIZE_MODE_STEP, WEIGHT_MODE_STEP)
]

FILL_FROM_LOOKUP = f"WITH {build_fill_ctes('t', _TRAIN, _FIRST_VALUE_STEPS)} SELECT row_id, outlet_size, item_weight FROM t2"

FILL_BY_KEY = f"""
WITH {build_fill_ctes('t', _TRAIN, [SIZE_MODE_STEP, WEIGHT_MODE_STEP])} SELECT row_id, outlet_size, item_weight FROM t2"""

FILL_DETERMINISTIC = f"""
WITH {_UNANIMOUS_CTES}
SELECT row_id, outlet_size, {_fill_source('outlet_size')} AS size_filled_by,
    item_weight, {_fill_source('item_weight')} AS weight_filled_by,
    item_visibility, {_fill_source('item_visibility')} AS visibility_filled_by
FROM t3"""

DETERMINISTIC_FILL_REPORT = f"WITH {_UNANIMOUS_CTES} " + union_all(
    f"""SELECT '{target}' AS target, '{predictor}' AS predictor,
        (SELECT count(*) FROM {group_statistic('unanimous', 't0', target, [predictor])}) AS map_size,
        count(*) FILTER ({target}_source = '{predictor}') AS filled_rows,
        count(*) FILTER ({target}_source NOT IN {('given', *predictors[: index + 1])}) AS remaining_rows FROM t3"""
    for target, predictors in PREDICTORS.items()
    for index, predictor in enumerate(predictors)
)

FILL_GLOBAL_MODE = f"""
WITH {build_fill_ctes('t', _TRAIN, [OVERALL_MODE_STEP])}
SELECT row_id, item_weight, item_weight_source = 'overall_mode' AS was_filled FROM t1"""

GROUP_MEDIANS = union_all(
    f"""SELECT '{level}' AS level, {[*keys, "''"][0]} AS group_key, {[*keys, "''", "''"][1]} AS second_key,
        n, v AS median FROM {_level_medians(level)}"""
    for level, keys in _LEVEL_KEYS.items()
)

FILL_HIERARCHICAL_MEDIAN = f"""
WITH {_median_fill_ctes(_TRAIN, 'pair', 'outlet')}
SELECT row_id, item_visibility, item_visibility_source AS source FROM t1"""

FILL_FIVE_LEVEL_MEDIAN = f"""
WITH {_median_fill_ctes(_PARSED_DIRTY_TABLE, *_LEVEL_KEYS)} SELECT row_id, item_visibility, item_visibility_source AS source FROM t1"""

MEDIAN_FILL_REPORT = f"""
WITH {_median_fill_ctes(_TRAIN, 'pair', 'outlet')}
SELECT count(*) FILTER (item_visibility_source <> 'given') AS missing_before,
    count(*) FILTER (item_visibility_source IN ('pair', 'outlet')) AS filled_count,
    count(*) FILTER (item_visibility IS NULL) AS missing_after,
    (SELECT count(*) FROM {_level_medians('pair')}) AS pair_medians,
    (SELECT count(*) FROM {_level_medians('item')}) AS item_medians,
    (SELECT count(*) FROM {_level_medians('outlet')}) AS outlet_medians,
    (SELECT median(item_visibility) FROM t0) AS global_median
FROM t1"""

VISIBILITY_SALES_BY_OUTLET_TYPE = f"""
WITH {build_fill_ctes('t', _TRAIN, [unanimous_step('item_visibility'), MEDIAN_STEP])}
SELECT outlet_type, count(*) AS n, count(*) - count(item_visibility) AS still_missing,
    avg(item_visibility) AS mean_visibility, sum(item_outlet_sales) AS total_sales
FROM t2 GROUP BY outlet_type"""

"""DuckDB reference SQL for the queries in ``features``."""

from shelfcast.plans.retail import COLUMN_TYPES, FEATURES, IDENTIFIERS, SALES
from shelfcast.queries.common_sql import union_all

_SPLITS = {"train": list(COLUMN_TYPES), "test": list(FEATURES)}


def _all_finite(columns) -> str:
    return (
        "("
        + " AND ".join(f"coalesce(isfinite({name}), false)" for name in columns)
        + ")"
    )


def _shuffled_position(salt: str) -> str:
    return f"(row_number() OVER (ORDER BY md5('{salt}:42:' || row_id)) - 1)"


MODEL_TABLE_SCAN = union_all(
    f"""SELECT '{split}' AS split_name, '{name}' AS column_name, {position} AS position,
        '{'target' if name == SALES else 'feature'}' AS role, {name in IDENTIFIERS} AS is_identifier,
        count(*) FILTER (NOT {_all_finite([name])}) AS bad_values, count(*) AS total_rows,
        count(*) FILTER ({_all_finite(columns)}) AS usable_rows FROM model_{split}"""
    for split, columns in _SPLITS.items()
    for position, name in enumerate(columns, 1)
)

_NON_FINITE_COLUMN_NAMES = ", ".join(
    f"if({_all_finite([name])}, NULL, '{name}')" for name in COLUMN_TYPES
)

UNUSABLE_ROWS = f"""
SELECT row_id, concat_ws(',', {_NON_FINITE_COLUMN_NAMES}) AS bad_columns FROM model_train WHERE NOT {_all_finite(COLUMN_TYPES)}"""

_Z_SCORES = ", ".join(
    f"""if(isfinite({name}), ({name} - (SELECT avg({name}) FROM usable))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM usable), NULL) AS {name}"""
    for name in FEATURES
)

STANDARDIZE = (
    f"WITH usable AS MATERIALIZED (FROM model_train WHERE {_all_finite(COLUMN_TYPES)}) "
    + union_all(
        f"SELECT '{split}' AS split_name, row_id, {_Z_SCORES} FROM model_{split}"
        for split in _SPLITS
    )
)

HOLDOUT_SPLIT = f"""
SELECT row_id, if({_shuffled_position('holdout')} * 100 < 35 * count(*) OVER (), 'validation', 'fit') AS subset
FROM model_train"""

APPROX_STABLE_SPLIT = """
SELECT row_id,
    if(('0x' || left(md5('holdout:42:' || row_id), 15))::BIGINT / 16 ** 15 < 0.35, 'validation', 'fit') AS subset
FROM model_train"""

KFOLD_ASSIGN = f"""
SELECT row_id, ({_shuffled_position('fold')} % 10)::INT AS fold_of_10, ({_shuffled_position('fold')} % 5)::INT AS fold_of_5
FROM model_train"""

_SCORE_CTES = """
features AS (
    SELECT column_name AS feature, position::INT - 1 AS position
    FROM (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE model_wide))
    WHERE feature NOT IN ('row_id', 'item_outlet_sales')),
cells AS MATERIALIZED (
    SELECT feature, x, item_outlet_sales AS y
    FROM (UNPIVOT model_wide ON COLUMNS(* EXCLUDE (row_id, item_outlet_sales)) INTO NAME feature VALUE x)
    WHERE isfinite(x) AND isfinite(y)),
centred AS (
    SELECT feature, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y FROM cells WINDOW w AS (PARTITION BY feature)),
pearson AS (
    SELECT feature, position, count(x) AS n,
        if(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), 0) AS score
    FROM features LEFT JOIN centred USING (feature) GROUP BY ALL),
f AS (
    SELECT * REPLACE (CASE WHEN n < 3 THEN 0 WHEN 1 - score ** 2 < 1e-12 THEN 1.7976931348623157e308
        ELSE (n - 2) * score ** 2 / (1 - score ** 2) END AS score)
    FROM pearson),
binned AS (
    SELECT feature, count(*) OVER (PARTITION BY feature) AS n,
        16 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // n AS x_bin,
        16 * (rank() OVER (PARTITION BY feature ORDER BY y) - 1) // n AS y_bin
    FROM cells),
terms AS (
    SELECT feature, n, count(*) / n * ln(count(*) * n / (sum(count(*)) OVER (PARTITION BY feature, x_bin)
        * sum(count(*)) OVER (PARTITION BY feature, y_bin))) AS term
    FROM binned GROUP BY feature, n, x_bin, y_bin),
mutual_info AS (
    SELECT feature, position, coalesce(max(n), 0) AS n, coalesce(sum(term), 0) AS score
    FROM features LEFT JOIN terms USING (feature) GROUP BY ALL)"""

PEARSON_SCORES = f"WITH {_SCORE_CTES} FROM pearson"

F_SCORES = f"WITH {_SCORE_CTES} FROM f"

MUTUAL_INFO_SCORES = f"WITH {_SCORE_CTES} FROM mutual_info"

TOP_K_FEATURES = f"WITH {_SCORE_CTES} " + union_all(
    f"""SELECT '{method}' AS method,
        row_number() OVER (ORDER BY printf('%.9e', score)::DOUBLE DESC, position DESC)::INT AS rank, feature, score
        FROM {method} QUALIFY rank <= greatest(10, floor(sqrt(count(*) OVER ())))"""
    for method in ("pearson", "mutual_info", "f")
)

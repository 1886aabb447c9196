"""DuckDB statements for the final outputs of the streaming queries in ``streams``."""

from shelfcast.plans.retail import COLUMN_TYPES
from shelfcast.queries.common_sql import (
    MEDIAN_STEP,
    OVERALL_MODE_STEP,
    SIZE_MODE_STEP,
    WEIGHT_MODE_STEP,
    filled,
    mark_missing,
    relabel_fat_content,
    with_source_columns,
    nan_to_null,
)

_DATA_COLUMNS = ", ".join(COLUMN_TYPES)
_DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM shelf_feed)"

STREAM_CLEAN_FEED = f"""
WITH train AS MATERIALIZED {mark_missing('shelf_train')},
messages AS {with_source_columns(mark_missing(_DEDUPLICATED_MESSAGES))},
sized AS {filled('messages', 'train', *SIZE_MODE_STEP)},
weighed AS {filled('sized', 'train', *WEIGHT_MODE_STEP)},
all_weighed AS {filled('weighed', 'train', *OVERALL_MODE_STEP)},
repaired AS {filled('all_weighed', 'train', *MEDIAN_STEP)}
SELECT message_id, row_id, {_DATA_COLUMNS} FROM {relabel_fat_content('repaired')}"""

STREAM_UPSERT_ROWS = f"""
WITH versions AS (
    SELECT row_id, NULL AS message_id, NULL AS recorded_at, {_DATA_COLUMNS} FROM shelf_train
    UNION ALL SELECT row_id, message_id, recorded_at, {_DATA_COLUMNS} FROM shelf_feed WHERE row_id IS NOT NULL)
SELECT row_id, message_id, {_DATA_COLUMNS} FROM {nan_to_null('versions')}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1"""

STREAM_MISSING_BY_DAY = f"""
SELECT recorded_at::DATE AS recorded_day, outlet_identifier, count(*) AS messages,
    count(*) - count(outlet_size) AS missing_size, count(*) - count(item_weight) AS missing_weight,
    count(*) - count(item_visibility) AS missing_visibility
FROM {mark_missing(_DEDUPLICATED_MESSAGES)} WHERE recorded_at IS NOT NULL GROUP BY ALL"""

STREAM_WEIGHT_LOOKUP = f"""
SELECT item_identifier, first(w ORDER BY n DESC, w) AS item_weight, sum(n)::BIGINT AS known_rows,
    count(*) AS distinct_weights
FROM (SELECT item_identifier, item_weight AS w, count(*) AS n FROM ({STREAM_UPSERT_ROWS}) GROUP BY ALL)
WHERE item_identifier IS NOT NULL AND w IS NOT NULL GROUP BY item_identifier"""

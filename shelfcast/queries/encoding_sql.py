"""DuckDB reference SQL for the queries in ``encoding``."""

from shelfcast.queries.common_sql import TEXT_COLUMNS, category_codes, encode_categories

ORDINAL_ENCODE = f"SELECT row_id, {', '.join(TEXT_COLUMNS)} FROM {encode_categories('shelf_train', 'shelf_train')}"

ENCODE_WITH_TRAIN_DICTIONARY = f"SELECT row_id, {', '.join(TEXT_COLUMNS)} FROM {encode_categories('shelf_test', 'shelf_train')}"

CODE_MISMATCH_REPORT = f"""
SELECT column_name, value, a.code AS train_code, b.code AS test_code,
    coalesce(a.n, 0) AS train_rows, coalesce(b.n, 0) AS test_rows
FROM {category_codes('shelf_train')} a FULL JOIN {category_codes('shelf_test')} b USING (column_name, value)
WHERE a.code IS DISTINCT FROM b.code"""

EXTEND_DICTIONARY = f"""
SELECT column_name, value,
    row_number() OVER (PARTITION BY column_name ORDER BY a.code IS NULL, value) - 1 AS code, a.code IS NULL AS is_new
FROM {category_codes('shelf_train')} a FULL JOIN {category_codes('shelf_feed')} b USING (column_name, value)"""

CATEGORY_PROFILE = f"""
SELECT column_name, value, code AS position, n, count(*) OVER (PARTITION BY column_name) AS cardinality
FROM {category_codes('shelf_train')}"""

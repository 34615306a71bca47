WITH all_values (table_name, column_names, value) AS (
    SELECT 'sources', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sources)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL
    SELECT 'price_snapshots', * FROM (SELECT COLUMNS(*)::VARCHAR FROM price_snapshots)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL
    SELECT 'runs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM runs)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
), required (table_name, column_names) AS (
    SELECT 'sources', unnest(['id', 'name', 'kind', 'base_url'])
    UNION ALL
    SELECT 'products',
           unnest(['id', 'source_id', 'external_id', 'title', 'category', 'attrs', 'first_seen_at'])
    UNION ALL
    SELECT 'price_snapshots', unnest(['id', 'product_id', 'collected_at', 'price_eur', 'is_available'])
    UNION ALL
    SELECT 'runs', unnest(['id', 'source_id', 'started_at', 'items_ok', 'items_failed', 'status'])
), limits (table_name, column_names, max_length) AS (
    VALUES ('sources', 'name', 100), ('sources', 'kind', 10), ('sources', 'base_url', 500),
           ('products', 'external_id', 100), ('products', 'category', 50), ('products', 'url', 500),
           ('runs', 'status', 20)
)
SELECT r.table_name, 'not_null' AS rule, r.column_names,
       count(v.table_name) FILTER (value IS NULL) AS n_violations
FROM required r LEFT JOIN all_values v USING (table_name, column_names) GROUP BY ALL
UNION ALL
SELECT l.table_name, 'max_length', l.column_names, count(*) FILTER (length(value) > max_length)
FROM limits l LEFT JOIN all_values USING (table_name, column_names) GROUP BY ALL
UNION ALL
SELECT r.table_name, 'unique', r.column_names, count(value) - count(DISTINCT value)
FROM required r LEFT JOIN all_values USING (table_name, column_names)
WHERE r.column_names IN ('id', 'name') GROUP BY ALL
UNION ALL
SELECT 'products', 'unique', 'source_id,external_id',
       count(*) - count(DISTINCT (source_id, external_id))
FROM products WHERE source_id IS NOT NULL AND external_id IS NOT NULL
UNION ALL
SELECT 'price_snapshots', 'unique', 'product_id,collected_at',
       count(*) - count(DISTINCT (product_id, collected_at))
FROM price_snapshots WHERE product_id IS NOT NULL AND collected_at IS NOT NULL
UNION ALL
SELECT 'products', 'foreign_key', 'source_id', count(source_id)
FROM products ANTI JOIN sources s ON s.id = source_id
UNION ALL
SELECT 'runs', 'foreign_key', 'source_id', count(source_id)
FROM runs ANTI JOIN sources s ON s.id = source_id
UNION ALL
SELECT 'price_snapshots', 'foreign_key', 'product_id', count(product_id)
FROM price_snapshots ANTI JOIN products p ON p.id = product_id

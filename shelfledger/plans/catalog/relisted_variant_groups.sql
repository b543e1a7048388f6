WITH RECURSIVE names AS (
    SELECT DISTINCT variant_id,
           nullif(trim(regexp_replace(lower(product_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
    FROM product_loads
    WHERE variant_id <> 1
), reachable(variant_id, other_id) AS (
    SELECT variant_id, variant_id FROM names
    UNION
    SELECT reachable.variant_id, namesake.variant_id
    FROM reachable
    JOIN names own ON own.variant_id = reachable.other_id
    JOIN names namesake ON namesake.name = own.name
)
SELECT variant_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reachable GROUP BY ALL

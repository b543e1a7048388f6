-- builds on: basket_members
WITH RECURSIVE occurrences(order_id, items) AS (
    SELECT order_id, [variant_id] FROM basket_members
    UNION ALL
    SELECT order_id, list_append(items, variant_id)
    FROM occurrences JOIN basket_members USING (order_id)
    WHERE variant_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, variant_id) >= 10
)
SELECT array_to_string(items, ',') AS variant_ids, cast(len(items) AS INT) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM basket_members) AS support
FROM occurrences
WHERE len(items) >= 2
GROUP BY items

-- builds on: basket_members
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY variant_id) AS baskets FROM basket_members
), pairs AS (
    SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.variant_id < b.variant_id
    GROUP BY ALL
)
SELECT *, pair_baskets / baskets_a AS confidence,
       pair_baskets / baskets_a / baskets_b * (SELECT count(DISTINCT order_id) FROM basket_members) AS lift
FROM pairs
WHERE pair_baskets >= 3

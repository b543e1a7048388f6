-- builds on: basket_pairs
WITH RECURSIVE arcs AS (
    SELECT variant_a AS variant_id, variant_b AS partner_id, pair_baskets FROM basket_pairs
    UNION ALL
    SELECT variant_b, variant_a, pair_baskets FROM basket_pairs
), nodes AS (
    SELECT variant_id, count(*) AS partner_count, cast(sum(pair_baskets) AS BIGINT) AS link_weight,
           count(*) OVER () AS n
    FROM arcs
    GROUP BY variant_id
), scores(step, variant_id, score) AS (
    SELECT 0, variant_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, partner_id, 0.15 / n + 0.85 * sum(score * pair_baskets / link_weight)
    FROM scores JOIN nodes USING (variant_id) JOIN arcs USING (variant_id)
    WHERE step < 20
    GROUP BY step, partner_id, n
)
SELECT variant_id, partner_count, link_weight, score FROM nodes JOIN scores USING (variant_id) WHERE step = 20

WITH RECURSIVE stores AS (
    SELECT
        store_id,
        like_store_id,
        if(regexp_full_match(like_store_id, '[0-9]+'), try_cast(like_store_id AS BIGINT), NULL) AS named
    FROM ${silver_store_full}
    WHERE store_id IS NOT NULL
), walks (store_id, outcome, root_store_id, hops) AS (
    SELECT store_id, if(like_store_id IS NULL, 'ROOT', 'BROKEN'), store_id, 0::BIGINT
    FROM stores
    WHERE named IS NULL OR named NOT IN (SELECT store_id FROM stores)
    UNION ALL
    SELECT stores.store_id, outcome, root_store_id, hops + 1 FROM stores JOIN walks ON named = walks.store_id
)
SELECT store_id, coalesce(outcome, 'LOOP') AS outcome, root_store_id, hops FROM stores LEFT JOIN walks USING (store_id)

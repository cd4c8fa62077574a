WITH lines AS (
    SELECT coalesce(c_mktsegment, 'unknown') AS segment, p_type AS box_type, o_custkey, l_quantity AS quantity,
        dense_rank() OVER (ORDER BY date_trunc('week', o_orderdate) DESC) AS age
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON l_partkey = p_partkey
    LEFT JOIN customer ON o_custkey = c_custkey
    WHERE l_quantity > 0 AND isfinite(l_quantity) AND o_orderdate IS NOT NULL AND p_type IS NOT NULL
),
pairs AS (
    SELECT segment, box_type, count(DISTINCT o_custkey) AS n_customers, sum(quantity) AS box_orders,
        sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY segment) AS segment_share,
        sum(sum(quantity)) OVER (PARTITION BY box_type) / sum(sum(quantity)) OVER () AS overall_share
    FROM lines
    WHERE age > 4
    GROUP BY segment, box_type
),
tests AS (
    SELECT pairs.*, coalesce(sum(quantity), 0) AS total,
        coalesce(sum(quantity) FILTER (lines.box_type = pairs.box_type), 0) AS actual
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS age FROM pairs) pairs LEFT JOIN lines USING (segment, age)
    GROUP BY ALL
)
SELECT segment, box_type, n_customers, box_orders, segment_share, overall_share,
    segment_share / overall_share AS preference,
    avg(abs(segment_share * total - actual)) AS mae_segment, avg(abs(overall_share * total - actual)) AS mae_overall
FROM tests
GROUP BY ALL

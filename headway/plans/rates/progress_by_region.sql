WITH last_orders AS (
    SELECT o_custkey, year(o_orderdate) AS order_year,
        TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)) AS amount
    FROM orders
    WHERE o_orderdate IS NOT NULL AND amount >= 0 AND amount < 500000
    QUALIFY row_number() OVER (
        PARTITION BY o_custkey, order_year ORDER BY o_orderdate DESC, o_orderkey DESC
    ) = 1
),
outcomes AS (
    SELECT r_name,
        o.amount - p.amount >= 100000 - 25000 * CAST(floor(p.amount / 100000) AS INT) AS met
    FROM last_orders o
    JOIN customer ON c_custkey = o.o_custkey
    LEFT JOIN last_orders p ON p.o_custkey = o.o_custkey AND p.order_year = 1999
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
    WHERE o.order_year = 2000
)
SELECT r_name, count(*) AS n_current, count(met) AS n_paired, count(*) FILTER (met) AS n_met,
    (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
FROM outcomes
GROUP BY r_name

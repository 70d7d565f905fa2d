-- 100 * x / y in whole numbers: half away from zero to six decimals, then to two.
CAST(CASE WHEN $y > 0 THEN 0.01 * CAST(sign($x) * (
    ((CAST(abs($x) * 100 AS HUGEINT) * 200000000 + CAST($y * 100 AS HUGEINT)) // (2 * CAST($y * 100 AS HUGEINT)) + 5000)
    // 10000) AS DECIMAL(35, 0)) ELSE 0 END AS DECIMAL(35, 2))

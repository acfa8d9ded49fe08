WITH laid_out AS (
    SELECT pol_num, premium,
        (sum(premium) OVER (ORDER BY pol_num) - premium)::DECIMAL(28, 2) AS premium_before
    FROM policy_facts
    WHERE is_valid AND premium > 0
), points AS (
    SELECT (2 * k - 1) * (SELECT sum(premium) FROM laid_out) * 0.001 AS point FROM range(1, 501) AS t(k)
)
SELECT pol_num, premium, premium_before, count(*)::INTEGER AS hits
FROM laid_out
JOIN points ON point > premium_before AND point <= premium_before + premium
GROUP BY ALL

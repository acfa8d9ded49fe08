-- Whole-number arithmetic in millionths keeps the division exact.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(pmt_mode, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(pmt_mode AS INTEGER) END AS mode_months,
        (mode_prem::DECIMAL(38, 2) * 100)::HUGEINT * 120000 AS millionths
    FROM policies
)
SELECT pol_num, mode_months,
    (sign(millionths) * sign(mode_months)
        * ((2 * abs(millionths) + abs(mode_months::BIGINT)) // (2 * abs(nullif(mode_months, 0)::BIGINT)))::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(24, 6) AS annual_premium,
    (mode_prem::DECIMAL(28, 2) * 1000
        * CASE pmt_mode WHEN '12' THEN 1 WHEN '06' THEN 2 WHEN '03' THEN 4 ELSE 12 END
    )::DECIMAL(28, 2) AS ape_upsell
FROM parsed

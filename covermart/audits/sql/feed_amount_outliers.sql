-- Amounts are taken in whole cents, whose halves and quarters a double holds exactly.
WITH amounts AS (
    SELECT DISTINCT pol_num, batch_trxn_amt, plan_code_base AS plan_code,
        (batch_trxn_amt::DECIMAL(38, 2) * 100)::HUGEINT::DOUBLE AS cents
    FROM submissions
    JOIN policies USING (pol_num)
    WHERE batch_trxn_amt > 0 AND plan_code_base IS NOT NULL
), centred AS (
    SELECT *, median(cents) OVER (PARTITION BY plan_code) AS middle FROM amounts
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY plan_code) AS usual FROM centred
)
SELECT pol_num, batch_trxn_amt, plan_code, middle / 100 AS median_amt, usual / 100 AS mad
FROM spread
WHERE abs(cents - middle) > 10 * usual

-- The exact mean of the column value_pct, to 8 places with halves away from zero.
(sign(sum(value_pct)) * (
    ((abs(sum(value_pct)) * 200000000)::HUGEINT + count(*)) // (2 * count(*))
))::DECIMAL(28, 0) * 0.00000001

-- The decimal that the column valor spells, or null.
try_cast(nullif(regexp_extract(
    replace(valor, ',', '.'),
    '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
), '') AS DECIMAL(18, 8))

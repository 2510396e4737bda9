-- The date that the column data spells, or null.
CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND data[7:] != '0000'
     THEN try(make_date(data[7:]::INT, data[4:5]::INT, data[1:2]::INT)) END

-- Filed customs lines, style spaces removed, ranked newest first per style and PO.
SELECT entry_no, po_numbers, replace(stylecode, ' ', '') AS stylecode, import_date, hs_code, hs_code2,
       adv_rate, adv_rate2, unit_1, description,
       CAST(row_number() OVER (PARTITION BY replace(stylecode, ' ', ''), po_numbers ORDER BY
         import_date DESC NULLS FIRST, entry_no DESC NULLS FIRST, hs_code DESC NULLS FIRST,
         hs_code2 DESC NULLS FIRST, adv_rate DESC NULLS FIRST, adv_rate2 DESC NULLS FIRST,
         unit_1 DESC NULLS FIRST, description DESC NULLS FIRST) AS INTEGER) AS rn
FROM import_lines
WHERE hs_code IN (SELECT hs_code FROM filed_imports WHERE hs_code IS NOT NULL)

-- The twenty serial keys with the most dispatch lines.
SELECT CAST(row_number() OVER (ORDER BY lines DESC, serial_key ASC) AS INTEGER) AS rank, *
FROM (
  SELECT replace(serialnumber, 's', '') AS serial_key, count(*) AS lines,
         count(DISTINCT shippingcountry) AS countries, min(rdate) AS first_rdate, max(rdate) AS last_rdate
  FROM shipment_lines WHERE replace(serialnumber, 's', '') <> '' GROUP BY 1
) t
ORDER BY lines DESC, serial_key ASC LIMIT 20

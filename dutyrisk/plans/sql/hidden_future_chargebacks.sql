-- Invoices whose newest record is after the run date while older records fall in range.
SELECT invoice, id AS newest_id, receivedate AS newest_receivedate, hidden_records
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY receivedate DESC NULLS FIRST, id DESC) AS rk,
         count(CASE WHEN receivedate >= DATE '2017-01-01' AND receivedate <= DATE '2024-05-01' THEN 1 END)
           OVER (PARTITION BY invoice) AS hidden_records
  FROM chargebacks WHERE invoice IS NOT NULL AND invoice <> ''
) t
WHERE rk = 1 AND receivedate > DATE '2024-05-01' AND hidden_records > 0

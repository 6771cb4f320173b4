-- Newest record per raw invoice, kept when the invoice is not blank and received in [2017-01-01, 2024-05-01].
SELECT id, invoice, status, amount, currency, casenum, receivedate, chargebackdate, settledate, reason,
       reasoncode, cbcovered, site, entryby
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY receivedate DESC NULLS FIRST, id DESC) AS rk
  FROM chargebacks
) t
WHERE rk = 1 AND invoice IS NOT NULL AND invoice <> ''
  AND receivedate >= DATE '2017-01-01' AND receivedate <= DATE '2024-05-01'

-- Placeholder settle and chargeback dates become NULL.
SELECT id,
       CASE WHEN settledate > DATE '1970-01-01' THEN settledate END AS settledate,
       CASE WHEN chargebackdate > DATE '1971-01-01' THEN chargebackdate END AS chargebackdate
FROM chargebacks

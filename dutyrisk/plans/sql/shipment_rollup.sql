-- Per transaction: greatest status, tracking numbers placed by their first shipment, latest return and refund.
WITH firsts AS (
  SELECT transactionid, trackingnumber, min(shipmentid) AS pos
  FROM shipments WHERE trackingnumber IS NOT NULL GROUP BY 1, 2
), lists AS (
  SELECT transactionid, string_agg(trackingnumber, ',' ORDER BY pos) AS trackingnumber_list
  FROM firsts GROUP BY 1
)
SELECT s.transactionid, max(s.extrastatus) AS extrastatus, l.trackingnumber_list,
       max(s.returndate) AS returndate, max(s.refunddate) AS refunddate
FROM shipments s LEFT JOIN lists l ON s.transactionid = l.transactionid
GROUP BY s.transactionid, l.trackingnumber_list

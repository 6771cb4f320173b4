-- Dispatch lines since 2000-01-01 with a usable serial, joined to shipment, order and lookups.
SELECT l.shipmentid, l.transactionid, l.invoicenum AS invoice, si.sitename, s.trackingnumber,
       l.sstatus, l.shippingcountry AS customercountry, c.countrycode AS customercountrycode, c.us,
       l.rdate, CAST(l.rdate AS DATE) AS dispatchdate, CAST(l.rdate AS DATE) + 1 AS exportdate,
       s.deliverydate, replace(l.serialnumber, 's', '') AS serialnumber_join,
       's' || replace(l.serialnumber, 's', '') AS serialnumber, l.productcode, l.ssales, s.cost,
       p.name AS productname, p.isportfolio, o.shippingoption
FROM shipment_lines l
JOIN shipments s ON l.shipmentid = s.shipmentid
JOIN sales_orders o ON s.transactionid = o.transactionid
LEFT JOIN sites si ON l.ordertype = si.ordertype
LEFT JOIN countries c ON l.shippingcountry = c.country
LEFT JOIN products p ON l.productcode = upper(trim(p.code))
WHERE l.rdate >= TIMESTAMP '2000-01-01' AND replace(l.serialnumber, 's', '') <> ''

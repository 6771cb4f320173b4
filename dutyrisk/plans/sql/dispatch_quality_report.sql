-- Dispatch lines that cannot become eligible exports, with the first failing test.
SELECT * FROM (
  SELECT l.shipmentid, l.transactionid, l.serialnumber, l.rdate, l.shippingcountry, l.productcode,
    CASE
      WHEN l.serialnumber IS NULL OR replace(l.serialnumber, 's', '') = '' THEN 'no_serial'
      WHEN l.rdate IS NULL THEN 'no_dispatch_time'
      WHEN l.rdate < TIMESTAMP '2000-01-01' THEN 'before_history'
      WHEN s.shipmentid IS NULL THEN 'no_shipment'
      WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.transactionid = s.transactionid) THEN 'no_order'
      WHEN l.shippingcountry IS NULL
        OR NOT EXISTS (SELECT 1 FROM countries c WHERE c.country = l.shippingcountry) THEN 'unknown_country'
      WHEN l.productcode IS NULL
        OR NOT EXISTS (SELECT 1 FROM products p WHERE upper(trim(p.code)) = l.productcode) THEN 'unknown_product'
    END AS reason
  FROM shipment_lines l LEFT JOIN shipments s ON l.shipmentid = s.shipmentid
) t WHERE reason IS NOT NULL

-- Normalised invoices whose spellings multiply order joins or latest records.
WITH o AS (
  SELECT trim(lower(invoicenum)) AS norm_invoice, count(*) AS order_rows,
         count(DISTINCT invoicenum) AS order_spellings
  FROM sales_orders WHERE trim(lower(invoicenum)) <> '' GROUP BY 1
), c AS (
  SELECT trim(lower(invoice)) AS norm_invoice, count(*) AS chargeback_rows,
         count(DISTINCT invoice) AS chargeback_spellings
  FROM chargebacks WHERE trim(lower(invoice)) <> '' GROUP BY 1
)
SELECT c.norm_invoice, coalesce(o.order_rows, 0) AS order_rows,
       coalesce(o.order_spellings, 0) AS order_spellings, c.chargeback_rows, c.chargeback_spellings
FROM c LEFT JOIN o ON c.norm_invoice = o.norm_invoice
WHERE coalesce(o.order_rows, 0) > 1 OR c.chargeback_spellings > 1

-- Domestic or international region from the free-text shipping country.
SELECT transactionid,
       CASE WHEN lower(shippingcountry) IN ('us', 'united states', 'usa', 'u.s.a.', 'u.s.a', 'u.s.')
            THEN 'US' ELSE 'INTL' END AS region
FROM sales_orders

-- Orders whose billing street equals the shipping street after trimming and lower-casing.
SELECT transactionid,
       CASE WHEN lower(trim(shippingstreet)) = lower(trim(ccstreet)) THEN 'Yes' ELSE 'No' END AS billingshippingmatch
FROM sales_orders

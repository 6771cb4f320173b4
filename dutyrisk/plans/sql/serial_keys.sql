-- Each distinct raw serial with its join key, display form and usability.
SELECT serialnumber,
       CASE WHEN replace(serialnumber, 's', '') <> '' THEN replace(serialnumber, 's', '') END AS serial_key,
       CASE WHEN replace(serialnumber, 's', '') <> '' THEN 's' || replace(serialnumber, 's', '') END AS display,
       coalesce(replace(serialnumber, 's', '') <> '', false) AS usable
FROM (SELECT DISTINCT serialnumber FROM shipment_lines) t

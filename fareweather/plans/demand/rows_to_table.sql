SELECT file_month, vendor_id, payment_type,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
            WHEN 4 THEN 'dispute' ELSE 'unknown' END AS label,
       total_amount
FROM taxi_trips

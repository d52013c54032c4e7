SELECT file_month, vendor_id,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       if(isfinite(extra), extra, NULL) AS extra,
       if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
       if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
       if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
       if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
       if(isfinite(total_amount), total_amount, NULL) AS total_amount
FROM taxi_trips

-- needs: bottle_regions
SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, LAT_GIN, LON_GIN,
       upper(flightNumber) AS flight_label,
       'Region: ' || region || '<br>Bottle Index: ' || CAST(bottle_index AS VARCHAR) || '<br>SWAS Case: ' || swas_case
         || '<br>SWAS Bottle: ' || swas_bottle AS text
FROM bottle_regions

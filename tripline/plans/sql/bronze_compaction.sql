SELECT * FROM bronze_trips

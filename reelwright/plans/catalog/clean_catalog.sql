-- uses: delivered_catalog_rows
SELECT * EXCLUDE (delivered_on) FROM delivered_catalog_rows WHERE delivered_on IS NULL

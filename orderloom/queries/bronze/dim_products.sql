-- uses: kept_products
SELECT codice AS product_code, descrizione AS description, categoria AS category, unita_misura AS unit, list_price
FROM kept_products

-- uses: kept_customers
SELECT
    id AS customer_id, ragione_sociale AS customer_name, partita_iva AS vat_number, indirizzo AS address,
    cap AS postcode, citta AS city, provincia AS province, email, telefono AS phone
FROM kept_customers

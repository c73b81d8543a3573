-- uses: routed_requests AS given_requests, order_versions
SELECT
    document_id, new.customer_raw AS customer_name, new.customer_ref, TRY_CAST(new.order_date_raw AS DATE) AS order_date,
    coalesce(new.order_date_raw != old.order_date_raw, false) AS date_repaired
FROM order_versions old JOIN order_versions new USING (document_id)
WHERE old.version = 0 AND new.version = 1

SELECT DISTINCT ON (payment_id)
    payment_id, trip_id, amount AS payment_amount, fee AS payment_fee,
    upper(trim(currency, $white_space)) AS currency,
    lower(trim(payment_status, $white_space)) AS payment_status,
    lower(trim(payment_provider, $white_space)) AS payment_provider,
    created_at, _airbyte_extracted_at AS ingested_at
FROM payments_raw
WHERE payment_id IS NOT NULL
ORDER BY created_at DESC NULLS LAST, ingested_at DESC

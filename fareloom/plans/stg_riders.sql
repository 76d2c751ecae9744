SELECT DISTINCT ON (rider_id)
    * EXCLUDE (_airbyte_extracted_at) REPLACE (
        lower(trim(country, $white_space)) AS country,
        trim(referral_code, $white_space) AS referral_code
    ),
    _airbyte_extracted_at AS ingested_at
FROM riders_raw
WHERE rider_id IS NOT NULL
ORDER BY created_at DESC NULLS LAST, ingested_at DESC

SELECT DISTINCT ON (city_id)
    * EXCLUDE (_airbyte_extracted_at) REPLACE (
        lower(trim(country, $white_space)) AS country,
        trim(city_name, $white_space) AS city_name
    ),
    _airbyte_extracted_at AS ingested_at
FROM cities_raw
WHERE city_id IS NOT NULL
ORDER BY ingested_at DESC

-- Each message once, with its payload as a record if that is one JSON object.
SELECT DISTINCT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS record
FROM extract_feed

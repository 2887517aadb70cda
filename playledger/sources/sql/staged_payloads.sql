staged AS (FROM stg_recently_played),
$decoded_payloads

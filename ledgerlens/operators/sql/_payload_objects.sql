-- distinct landed payloads whose body is a JSON object
SELECT * FROM (SELECT * FROM raw_payloads QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'

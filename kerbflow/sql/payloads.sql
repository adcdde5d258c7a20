-- Every message with `payload`: its text if that is a JSON object. Bytes that aren't UTF-8 read as U+FFFD.
WITH texts AS (
    SELECT *, CASE WHEN value IS NULL OR try(decode(value)) IS NOT NULL THEN try(decode(value)) ELSE
        decode(unhex(array_to_string([
            if(try(decode(unhex(symbol))) IS NULL, 'EFBFBD', symbol)
            FOR symbol IN regexp_extract_all(hex(value), '[CD].[89AB].|E.([89AB].){1,2}|F[0-4]([89AB].){1,3}|..')
        ], '')))
    END AS text
    FROM topic_messages
)
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
FROM texts

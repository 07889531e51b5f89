-- Every delivery, with its payload as `object` if it is a JSON object, and the time it states.
SELECT *,
    try_cast(regexp_extract(object ->> 'created_at', '^\d{4}-\d\d-\d\dT[\d:.]+') AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(zone.sign || zone.hours AS INT) * 60
            + try_cast(zone.sign || zone.minutes AS INT), 0)) AS created_at
FROM (
    SELECT *,
        if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object,
        regexp_extract(object ->> 'created_at', '([+-])(\d+):(\d+)$', ['sign', 'hours', 'minutes'])
            AS zone
    FROM sync_records
)
